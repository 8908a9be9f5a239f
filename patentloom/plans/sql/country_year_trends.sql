WITH credits AS (
    SELECT patent_id, inventor_id, year, country,
        count(country) OVER (PARTITION BY patent_id) AS placed,
        count(DISTINCT patent_id) OVER (PARTITION BY year) AS linked
    FROM patent_inventors JOIN patents USING (patent_id) LEFT JOIN inventors USING (inventor_id)
    WHERE year BETWEEN 1990 AND 2024
)
SELECT country, year, count(DISTINCT patent_id) AS total_patents, count(DISTINCT inventor_id) AS total_inventors,
    sum(1 / placed) AS fractional_patents, 100 * total_patents / linked AS share_pct,
    rank() OVER (PARTITION BY year ORDER BY count(DISTINCT patent_id) DESC) AS rank_in_year
FROM credits
WHERE country IS NOT NULL
GROUP BY country, year, linked
