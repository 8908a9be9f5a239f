WITH counts AS (
    SELECT country, mainclass_id, count(DISTINCT patent_id) AS patents
    FROM patent_links JOIN inventors USING (inventor_id) JOIN patent_classes USING (patent_id)
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (patents / sum(patents) OVER (PARTITION BY country))
    / (sum(patents) OVER (PARTITION BY mainclass_id) / sum(patents) OVER ()) AS specialization
FROM counts
