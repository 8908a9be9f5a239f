SELECT patent_id, title, filing_date, grant_date, year, delivery = 1 AS is_new FROM all_patents
