WITH cells AS (
    SELECT 'raw_locations' AS source, *
    FROM raw_locations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
    UNION ALL SELECT 'raw_applications', *
    FROM raw_applications UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
    UNION ALL SELECT 'raw_patents', *
    FROM raw_patents UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
    UNION ALL SELECT 'raw_inventors', *
    FROM raw_inventors UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
    UNION ALL SELECT 'raw_assignees', *
    FROM raw_assignees UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
    UNION ALL SELECT 'raw_classes', *
    FROM raw_classes UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
    UNION ALL SELECT 'raw_citations', *
    FROM raw_citations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
),
judged AS (SELECT *, list_contains(tokens, cell) AS is_token, trim(cell, white_space) AS trimmed FROM cells, rules)
SELECT source, column_name, count(*) AS row_count, count(*) - count(cell) AS null_cells,
    count(*) FILTER (is_token) AS token_cells,
    count(*) FILTER (NOT is_token AND trimmed = '') AS blank_cells,
    count(*) FILTER (trimmed NOT IN ('', cell)) AS padded_cells,
    count(DISTINCT trimmed) FILTER (NOT is_token) AS distinct_values,
    max(length(cell)) AS max_length
FROM judged
GROUP BY source, column_name
