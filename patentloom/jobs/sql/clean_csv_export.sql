SELECT 'clean_patents' AS export_name, patent_id AS id, concat(title) AS label, concat(filing_date) AS filing_date,
    concat(grant_date) AS grant_date, concat(year) AS year
FROM patents
UNION ALL BY NAME
SELECT 'clean_companies' AS export_name, company_id AS id, name AS label, concat(type) AS type,
    concat(city) AS city, concat(state) AS state, concat(country) AS country
FROM companies
UNION ALL BY NAME
SELECT 'clean_inventors' AS export_name, inventor_id AS id, name AS label,
    concat(city) AS city, concat(state) AS state, concat(country) AS country
FROM inventors
