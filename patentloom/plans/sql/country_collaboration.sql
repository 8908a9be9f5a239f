WITH sized AS (
    SELECT patent_id, country, count(*) OVER (PARTITION BY country) AS size
    FROM (SELECT DISTINCT patent_id, country FROM patent_links JOIN inventors USING (inventor_id))
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_patents,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized AS a JOIN sized AS b ON a.patent_id = b.patent_id AND a.country < b.country
GROUP BY a.country, b.country, a.size, b.size
