WITH dated AS (SELECT * FROM patent_classes JOIN patents USING (patent_id) WHERE year BETWEEN 1990 AND 2024),
series AS (
    SELECT mainclass_id, year, count(patent_id) AS grants
    FROM (SELECT mainclass_id, unnest(range(1990, 2025)) AS year FROM dated GROUP BY mainclass_id)
    LEFT JOIN dated USING (mainclass_id, year)
    GROUP BY ALL
),
lines AS (
    SELECT mainclass_id, regr_slope(grants, year - 2025) AS rise, regr_intercept(grants, year - 2025) AS start
    FROM series GROUP BY ALL
)
SELECT mainclass_id, (2025 + ahead)::INTEGER AS year,
    if(abs(rise) > 1e-9, rise, 0) AS slope,
    if(start + rise * ahead > 1e-9, start + rise * ahead, 0) AS forecast_patents
FROM (SELECT *, unnest([0, 1, 2]) AS ahead FROM lines)
