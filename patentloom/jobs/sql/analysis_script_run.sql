SELECT 'top_inventors' AS analysis, position, inventor AS label, total_patents AS amount
FROM ranked_inventors WHERE position <= 15
UNION ALL SELECT 'top_companies', position, company, total_patents FROM ranked_companies WHERE position <= 15
UNION ALL SELECT 'top_countries', position, country, total_patents FROM ranked_countries WHERE position <= 20
UNION ALL SELECT 'yearly_change', position, year::VARCHAR, total_patents - lag(total_patents) OVER (ORDER BY year)
FROM report_years
UNION ALL SELECT 'patent_details', position, patent_id, year FROM ranked_details WHERE position <= 50
UNION ALL SELECT 'top_company_per_country', position, company, total_patents
FROM ranked_champions WHERE position <= 20
UNION ALL SELECT 'inventor_ranking', position, inventor, rank_in_country
FROM ranked_placed_inventors WHERE position <= 30
