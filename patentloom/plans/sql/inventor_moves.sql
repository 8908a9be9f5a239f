WITH steps AS (
    SELECT inventor_id, grant_date, company_id AS to_company_id,
        lag(company_id) OVER (PARTITION BY inventor_id ORDER BY grant_date, patent_id) AS from_company_id
    FROM patent_inventors JOIN patents USING (patent_id)
    JOIN (FROM patent_owners QUALIFY count(*) OVER (PARTITION BY patent_id) = 1) USING (patent_id)
    WHERE grant_date IS NOT NULL
)
SELECT from_company_id, to_company_id, count(*) AS moves, count(DISTINCT inventor_id) AS inventors,
    max(grant_date) AS last_move
FROM steps
WHERE from_company_id <> to_company_id
GROUP BY ALL
