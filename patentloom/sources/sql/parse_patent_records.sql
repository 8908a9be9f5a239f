SELECT trim(cells[1], white_space) AS patent_id, trim(cells[4], white_space) AS patent_title,
    trim(cells[3], white_space) AS patent_date
FROM split_records, rules
WHERE file_name = 'patents' AND NOT is_blank
