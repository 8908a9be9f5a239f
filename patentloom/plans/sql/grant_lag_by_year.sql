SELECT year, count(*) AS patents, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM (SELECT year, (grant_date - filing_date)::INTEGER AS days FROM patents)
WHERE days >= 0
GROUP BY year
