-- Decimals take an exact half up, which doubles do not promise.
SELECT country, total_patents, total_inventors, round(share_pct::DECIMAL(18, 12), 4)::DOUBLE AS share_pct
FROM ranked_countries
WHERE position <= 20
