WITH both_bridges AS (
    SELECT *, false AS is_after FROM patent_links
    UNION ALL
    SELECT patent_id, inventor_id, company_id, true
    FROM all_inventor_rows
    LEFT JOIN (SELECT DISTINCT patent_id, company_id FROM all_assignee_rows WHERE company_id IS NOT NULL)
        USING (patent_id)
    WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL
)
SELECT patent_id, inventor_id, company_id,
    count(*) FILTER (NOT is_after) AS copies_before, count(*) FILTER (is_after) AS copies_after
FROM both_bridges
GROUP BY patent_id, inventor_id, company_id
HAVING copies_before <> copies_after
