SELECT * REPLACE (nullif(label, '') AS label, nullif(country, '') AS country)
FROM (
    SELECT 'top_inventors' AS report, position, inventor AS label, country, total_patents AS patents
    FROM ranked_inventors WHERE position <= 10
    UNION ALL BY NAME
    SELECT 'top_companies' AS report, position, company AS label, country, total_patents AS patents
    FROM ranked_companies WHERE position <= 10
    UNION ALL BY NAME
    SELECT 'country_trends' AS report, position, country AS label, total_patents AS patents, total_inventors,
        round(share_pct::DECIMAL(18, 12), 4)::DOUBLE AS share_pct
    FROM ranked_countries WHERE position <= 15
    UNION ALL BY NAME
    SELECT 'yearly_trends' AS report, position, year::VARCHAR AS label, total_patents AS patents FROM report_years
    UNION ALL BY NAME
    SELECT 'top_categories' AS report, position, mainclass_id AS label, patents
    FROM ranked_categories WHERE position <= 10
    UNION ALL BY NAME
    SELECT 'inventor_ranking' AS report, position, inventor AS label, country, total_patents AS patents,
        global_rank, rank_in_country
    FROM ranked_placed_inventors WHERE position <= 20
)
