WITH dated AS (SELECT * FROM patent_links LEFT JOIN patents USING (patent_id)),
runs AS (
    SELECT inventor_id, count(DISTINCT year) AS length
    FROM (SELECT *, year - dense_rank() OVER (PARTITION BY inventor_id ORDER BY year) AS run FROM dated)
    GROUP BY inventor_id, run
)
SELECT inventor_id, count(DISTINCT patent_id) AS patents, count(DISTINCT company_id) AS companies,
    min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS active_years, max(length) AS longest_run
FROM dated JOIN inventors USING (inventor_id) JOIN runs USING (inventor_id)
GROUP BY inventor_id
