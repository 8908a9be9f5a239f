SELECT cells[1] AS patent_id, cells[3] AS citation_patent_id, cells[4] AS category
FROM split_records
WHERE file_name = 'citations' AND NOT is_blank AND NOT is_broken
