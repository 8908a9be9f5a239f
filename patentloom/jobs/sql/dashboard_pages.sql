SELECT 'overview' AS page, 1::BIGINT AS position, 'total_patents' AS label, count(*) AS amount FROM patents
UNION ALL SELECT 'overview', 2, 'total_inventors', count(*) FROM inventors
UNION ALL SELECT 'overview', 3, 'total_companies', count(*) FROM companies
UNION ALL SELECT 'overview', 4, 'total_links', count(*) FROM patent_links
UNION ALL SELECT 'trends', row_number() OVER (ORDER BY year), year::VARCHAR, count(*)
FROM patents WHERE year BETWEEN 1976 AND 2024 GROUP BY year
UNION ALL SELECT 'categories', position, mainclass_id, patents FROM ranked_categories WHERE position <= 30
UNION ALL BY NAME
SELECT 'inventors' AS page, position, inventor AS label, total_patents AS amount, country
FROM ranked_inventors WHERE position <= 30
UNION ALL BY NAME
SELECT 'companies' AS page, position, company AS label, total_patents AS amount, country, type
FROM ranked_companies WHERE position <= 30
UNION ALL BY NAME
SELECT 'countries' AS page, position, country AS label, total_patents AS amount, total_inventors,
    round(share_pct::DECIMAL(18, 12), 2)::DOUBLE AS share_pct
FROM ranked_countries WHERE position <= 30
