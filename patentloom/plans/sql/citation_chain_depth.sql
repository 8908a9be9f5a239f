WITH RECURSIVE backward AS (
    SELECT citing, cited
    FROM edges JOIN patents AS later ON later.patent_id = citing JOIN patents AS earlier ON earlier.patent_id = cited
    WHERE earlier.grant_date < later.grant_date
),
chains AS (
    SELECT patent_id, 0 AS depth FROM patents WHERE grant_date IS NOT NULL
    UNION
    SELECT citing, depth + 1 FROM chains JOIN backward ON cited = patent_id
)
SELECT patent_id, max(depth) AS depth FROM chains GROUP BY patent_id
