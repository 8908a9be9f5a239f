SELECT country, company_id, company, total_patents FROM ranked_champions WHERE position <= 20
