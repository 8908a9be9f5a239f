WITH jointly_owned AS (SELECT patent_id FROM patent_owners GROUP BY patent_id HAVING count(*) > 1),
focus AS (
    SELECT company_id, count(*) AS classes, first(mainclass_id ORDER BY held DESC, mainclass_id) AS top_class
    FROM (
        SELECT company_id, mainclass_id, count(*) AS held
        FROM patent_owners JOIN patent_classes USING (patent_id) GROUP BY ALL
    )
    GROUP BY company_id
)
SELECT company_id, name AS company, count(DISTINCT patent_id) AS patents, count(DISTINCT inventor_id) AS inventors,
    count(DISTINCT patent_id) FILTER (patent_id IN (FROM jointly_owned)) AS shared_patents,
    min(year) AS first_year, max(year) AS last_year, coalesce(focus.classes, 0) AS classes, top_class
FROM patent_links JOIN companies USING (company_id)
LEFT JOIN patents USING (patent_id) LEFT JOIN focus USING (company_id)
GROUP BY company_id, name, focus.classes, top_class
