WITH dated AS (SELECT * FROM patent_classes JOIN patents USING (patent_id) WHERE year BETWEEN 1990 AND 2024),
series AS (
    SELECT mainclass_id, year, count(patent_id) AS patents
    FROM (SELECT mainclass_id, unnest(range(1990, 2025))::INTEGER AS year FROM dated GROUP BY mainclass_id)
    LEFT JOIN dated USING (mainclass_id, year)
    GROUP BY ALL
)
SELECT mainclass_id, year, patents, 100 * patents / classed AS share_pct,
    avg(patents) OVER (PARTITION BY mainclass_id ORDER BY year ROWS 4 PRECEDING) AS moving_avg
FROM series LEFT JOIN (SELECT year, count(DISTINCT patent_id) AS classed FROM dated GROUP BY year) USING (year)
