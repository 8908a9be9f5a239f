SELECT company_id, name, count(DISTINCT inventor_id) AS inventors, count(DISTINCT patent_id) AS patents,
    min(inventor_id) AS first_inventor_id
FROM patent_links JOIN inventors USING (inventor_id)
WHERE company_id IS NOT NULL
GROUP BY company_id, name
HAVING count(DISTINCT inventor_id) > 1
