WITH typed AS (
    SELECT year, patent_id, if(company_id IS NULL, 'unassigned', coalesce(type, 'unknown')) AS owner_type,
        count(DISTINCT patent_id) OVER (PARTITION BY year) AS linked
    FROM patent_links JOIN patents USING (patent_id) LEFT JOIN companies USING (company_id)
    WHERE year BETWEEN 1990 AND 2024
)
SELECT year, owner_type, count(DISTINCT patent_id) AS patents, 100 * count(DISTINCT patent_id) / linked AS share_pct
FROM typed
GROUP BY year, owner_type, linked
