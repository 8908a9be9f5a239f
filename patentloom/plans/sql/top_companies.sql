SELECT company_id, company, country, type, total_patents FROM ranked_companies WHERE position <= 15
