WITH mentions AS (
    SELECT cited AS patent_id, citing AS follower, true AS is_direct FROM edges
    UNION
    SELECT own.citing, other.citing, false FROM edges AS own JOIN edges AS other USING (cited)
),
followers AS (
    SELECT mentions.patent_id, bool_or(is_direct) AS cites_patent, bool_or(NOT is_direct) AS cites_reference
    FROM mentions JOIN patents AS focal USING (patent_id) JOIN patents AS later ON later.patent_id = follower
    WHERE later.grant_date > focal.grant_date AND later.year <= focal.year + 5
    GROUP BY mentions.patent_id, follower
)
SELECT patent_id,
    count(*) FILTER (cites_patent AND NOT cites_reference) AS patent_only,
    count(*) FILTER (cites_patent AND cites_reference) AS patent_and_references,
    count(*) FILTER (NOT cites_patent) AS references_only,
    (patent_only - patent_and_references) / nullif(count(cites_patent), 0) AS disruption
FROM patents LEFT JOIN followers USING (patent_id)
WHERE grant_date IS NOT NULL
GROUP BY patent_id
