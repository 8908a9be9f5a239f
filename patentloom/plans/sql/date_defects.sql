SELECT 'raw_' || kind AS source,
    CASE
        WHEN concat(date_text) = '' THEN 'missing'
        WHEN NOT regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN 'other_format'
        WHEN try_cast(date_text AS DATE) IS NULL THEN 'impossible_day'
        ELSE 'implausible_year'
    END AS defect,
    count(*) AS row_count, min(date_text) AS example
FROM dated_cells
WHERE kind IN ('patents', 'applications') AND delivery = 0 AND valid_date IS NULL
GROUP BY ALL
