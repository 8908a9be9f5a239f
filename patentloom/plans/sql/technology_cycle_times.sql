WITH ages AS (
    SELECT lead_class, (later.grant_date - earlier.grant_date)::INTEGER AS days
    FROM edges JOIN patents AS later ON later.patent_id = citing JOIN patents AS earlier ON earlier.patent_id = cited
    JOIN lead_classes ON lead_classes.patent_id = citing
)
SELECT lead_class, count(*) AS citations, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM ages
WHERE days >= 0
GROUP BY lead_class
