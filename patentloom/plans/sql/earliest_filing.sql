SELECT patent_id, min(filing_date) AS filing_date FROM application_rows WHERE patent_id IS NOT NULL GROUP BY patent_id
