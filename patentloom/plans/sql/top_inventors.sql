SELECT inventor_id, inventor, country, total_patents FROM ranked_inventors WHERE position <= 15
