SELECT a.inventor_id AS inventor_a, b.inventor_id AS inventor_b, count(*) AS shared_patents,
    min(year) AS first_year, max(year) AS last_year
FROM patent_inventors AS a JOIN patent_inventors AS b USING (patent_id) LEFT JOIN patents USING (patent_id)
WHERE a.inventor_id < b.inventor_id
GROUP BY ALL
