SELECT ['city', 'state', 'country', 'world'][1 + bit_count(grouping(country, state, city))] AS level,
    country, state, city, count(DISTINCT inventor_id) AS inventors, count(DISTINCT patent_id) AS patents
FROM patent_links JOIN inventors USING (inventor_id)
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
