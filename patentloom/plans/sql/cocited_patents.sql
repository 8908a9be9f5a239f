WITH sized AS (SELECT *, count(*) OVER (PARTITION BY cited) AS size FROM edges)
SELECT a.cited AS patent_a, b.cited AS patent_b, count(*) AS cocitations, count(*) / sqrt(a.size * b.size) AS strength
FROM sized AS a JOIN sized AS b ON a.citing = b.citing AND a.cited < b.cited
GROUP BY a.cited, b.cited, a.size, b.size
HAVING count(*) >= 3
