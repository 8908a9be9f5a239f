WITH mentions AS (
    SELECT 'inventor' AS entity, inventor_id AS entity_id, name, location_id, file_pos FROM inventor_rows
    UNION ALL SELECT 'company', company_id, name, location_id, file_pos FROM assignee_rows
),
counted AS (SELECT *, count(*) OVER (PARTITION BY entity, entity_id, name) AS copies FROM mentions)
SELECT entity, entity_id, count(*) AS row_count, count(DISTINCT nullif(name, '')) AS name_count,
    count(DISTINCT country) AS country_count,
    first(name ORDER BY file_pos) FILTER (name <> '') AS kept_name,
    first(name ORDER BY copies DESC, name) FILTER (name <> '') AS commonest_name
FROM counted LEFT JOIN locations USING (location_id)
WHERE entity_id IS NOT NULL
GROUP BY entity, entity_id
HAVING name_count > 1 OR country_count > 1
