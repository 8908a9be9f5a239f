WITH violations (check_name, orphan_id) AS (
    SELECT 'links_patent_fk', patent_id FROM patent_links ANTI JOIN patents USING (patent_id)
    UNION ALL SELECT 'links_inventor_fk', inventor_id FROM patent_links ANTI JOIN inventors USING (inventor_id)
    UNION ALL SELECT 'links_company_fk', company_id FROM patent_links ANTI JOIN companies USING (company_id)
    UNION ALL SELECT 'classifications_patent_fk', patent_id FROM classifications ANTI JOIN patents USING (patent_id)
    UNION ALL SELECT 'citations_patent_fk', patent_id FROM citations ANTI JOIN patents USING (patent_id)
)
SELECT check_name, orphan_id, count(*) AS row_count, trim(orphan_id, white_space) <> orphan_id AS is_padded
FROM violations, rules
WHERE orphan_id IS NOT NULL
GROUP BY ALL
