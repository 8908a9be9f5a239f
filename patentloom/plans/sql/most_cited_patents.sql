SELECT year, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, patent_id) AS position,
    patent_id, title, count(*) AS cites_received
FROM patents JOIN edges ON cited = patent_id
WHERE year IS NOT NULL
GROUP BY year, patent_id, title
QUALIFY position <= 10
