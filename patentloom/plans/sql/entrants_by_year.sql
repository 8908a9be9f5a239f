WITH dated AS (SELECT * FROM patent_links JOIN patents USING (patent_id) WHERE year IS NOT NULL),
activity (entity, entity_id, year) AS (
    SELECT 'inventor', inventor_id, year FROM dated JOIN inventors USING (inventor_id)
    UNION SELECT 'company', company_id, year FROM dated JOIN companies USING (company_id)
)
SELECT entity, year, count(*) AS active, count(*) FILTER (is_first) AS entrants, 100 * entrants / active AS entrant_pct
FROM (SELECT *, year = min(year) OVER (PARTITION BY entity, entity_id) AS is_first FROM activity)
GROUP BY entity, year
