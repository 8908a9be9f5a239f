WITH sized AS (SELECT *, count(*) OVER (PARTITION BY citing) AS size FROM edges)
SELECT a.citing AS patent_a, b.citing AS patent_b, count(*) AS shared_references,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.cited = b.cited AND a.citing < b.citing
GROUP BY a.citing, b.citing, a.size, b.size
HAVING shared_references >= 3 AND similarity >= 0.5
