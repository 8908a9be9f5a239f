SELECT * EXCLUDE (position) FROM ranked_details
