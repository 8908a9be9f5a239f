WITH credits AS (
    SELECT 'inventor' AS board, inventor_id AS entity_id, patent_id, greatest(mention.delivery, named.delivery) AS since
    FROM all_inventor_rows AS mention JOIN all_inventors AS named USING (inventor_id)
    UNION ALL
    SELECT 'country', country, patent_id, greatest(mention.delivery, named.delivery)
    FROM all_inventor_rows AS mention JOIN all_inventors AS named USING (inventor_id)
    UNION ALL
    SELECT 'company', company_id, patent_id, greatest(mention.delivery, named.delivery, team.delivery)
    FROM all_assignee_rows AS mention JOIN all_companies AS named USING (company_id)
    JOIN all_inventor_rows AS team USING (patent_id)
    WHERE inventor_id IS NOT NULL
),
counts AS (
    SELECT board, entity_id,
        nullif(count(DISTINCT patent_id) FILTER (since = 0), 0) AS patents_before, count(DISTINCT patent_id) AS patents_after
    FROM credits WHERE entity_id IS NOT NULL AND patent_id IS NOT NULL GROUP BY ALL
)
SELECT *,
    CASE WHEN patents_before > 0 THEN rank() OVER (PARTITION BY board ORDER BY patents_before DESC NULLS LAST) END AS rank_before,
    rank() OVER (PARTITION BY board ORDER BY patents_after DESC) AS rank_after
FROM counts
