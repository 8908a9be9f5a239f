SELECT * EXCLUDE (position) FROM ranked_placed_inventors
