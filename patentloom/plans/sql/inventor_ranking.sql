SELECT inventor_id, inventor, country, total_patents, global_rank, rank_in_country,
    round(pct_of_all_patents::DECIMAL(18, 12), 4)::DOUBLE AS pct_of_all_patents
FROM ranked_placed_inventors
WHERE position <= 30
