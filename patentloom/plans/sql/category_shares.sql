SELECT mainclass_id, patents,
    round((100 * patents / nullif(sum(patents) OVER (), 0))::DECIMAL(18, 12), 1)::DOUBLE AS share_pct
FROM ranked_categories
WHERE position <= 10
