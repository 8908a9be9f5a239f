SELECT file_name,
    CASE
        WHEN is_blank THEN 'empty'
        WHEN is_broken THEN 'broken'
        ELSE ['short', 'ok', 'long'][2 + sign(len(fields) - if(file_name = 'patents', 5, 4))]
    END AS shape,
    count(*) AS records, min(file_pos) AS first_file_pos
FROM split_records
WHERE file_name IN ('patents', 'citations')
GROUP BY ALL
