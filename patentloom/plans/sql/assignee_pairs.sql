SELECT DISTINCT patent_id, company_id FROM assignee_rows WHERE patent_id IS NOT NULL AND company_id IS NOT NULL
