SELECT year, count(*) AS patents, avg(size) AS mean_size,
    list(size ORDER BY size)[(count(*) + 1) // 2] AS median_size,
    list(size ORDER BY size)[(9 * count(*) + 9) // 10] AS p90_size,
    max(size) AS max_size
FROM (SELECT patent_id, count(DISTINCT inventor_id) AS size FROM patent_links GROUP BY ALL)
JOIN patents USING (patent_id)
WHERE year IS NOT NULL
GROUP BY year
