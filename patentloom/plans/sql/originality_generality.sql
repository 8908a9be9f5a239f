WITH backward AS (
    SELECT citing AS patent_id, sum(n)::BIGINT AS total, 1 - sum(n * n) / (sum(n) * sum(n)) AS spread
    FROM (SELECT citing, lead_class, count(*) AS n FROM edges JOIN lead_classes ON patent_id = cited GROUP BY ALL)
    GROUP BY citing
),
forward AS (
    SELECT cited AS patent_id, sum(n)::BIGINT AS total, 1 - sum(n * n) / (sum(n) * sum(n)) AS spread
    FROM (SELECT cited, lead_class, count(*) AS n FROM edges JOIN lead_classes ON patent_id = citing GROUP BY ALL)
    GROUP BY cited
)
SELECT patent_id, coalesce(backward.total, 0) AS classed_references, backward.spread AS originality,
    coalesce(forward.total, 0) AS classed_citers, forward.spread AS generality
FROM patents LEFT JOIN backward USING (patent_id) LEFT JOIN forward USING (patent_id)
