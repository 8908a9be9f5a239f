WITH delivered AS (
    SELECT * FROM all_patent_rows WHERE delivery = 1 AND patent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY file_pos) = 1
),
compared AS (
    SELECT patent_id, delivered.title IS DISTINCT FROM patents.title AS title_changed,
        delivered.grant_date IS DISTINCT FROM patents.grant_date AS date_changed,
        if(title_changed OR date_changed, 'changed', 'unchanged') AS status
    FROM delivered JOIN patents USING (patent_id)
)
SELECT patent_id, coalesce(status, 'new') AS status, title_changed, date_changed
FROM delivered LEFT JOIN compared USING (patent_id)
