SELECT * EXCLUDE (inventor_id, company_id, position) FROM ranked_details WHERE position <= 50
