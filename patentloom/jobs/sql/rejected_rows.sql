SELECT *
FROM (
    SELECT 'raw_locations' AS source, file_pos,
        CASE WHEN location_id IS NULL THEN 'missing_id'
            WHEN file_pos < max(file_pos) OVER (PARTITION BY location_id) THEN 'superseded' END AS reason
    FROM location_rows
    UNION ALL SELECT 'raw_patents', file_pos,
        CASE WHEN patent_id IS NULL THEN 'missing_id'
            WHEN file_pos > min(file_pos) OVER (PARTITION BY patent_id) THEN 'duplicate_id' END
    FROM patent_rows
    UNION ALL SELECT 'raw_applications', file_pos,
        CASE WHEN patent_id IS NULL THEN 'missing_id' WHEN filing_date IS NULL THEN 'bad_date' END
    FROM application_rows
    UNION ALL SELECT 'raw_inventors', file_pos,
        CASE WHEN inventor_id IS NULL THEN 'missing_id' WHEN patent_id IS NULL THEN 'missing_patent'
            WHEN name = '' THEN 'missing_name' END
    FROM inventor_rows
    UNION ALL SELECT 'raw_assignees', file_pos,
        CASE WHEN company_id IS NULL THEN 'missing_id' WHEN patent_id IS NULL THEN 'missing_patent'
            WHEN name = '' THEN 'missing_name' END
    FROM assignee_rows
)
WHERE reason IS NOT NULL
