SELECT company_id, year, name AS company, count(*) AS total_patents,
    count(*) - lag(count(*)) OVER career AS yoy_change,
    (sum(count(*)) OVER career)::BIGINT AS running_patents,
    rank() OVER (PARTITION BY year ORDER BY count(*) DESC) AS rank_in_year
FROM patent_owners JOIN companies USING (company_id) JOIN patents USING (patent_id)
WHERE year BETWEEN 1990 AND 2024
GROUP BY company_id, year, name
WINDOW career AS (PARTITION BY company_id ORDER BY year)
