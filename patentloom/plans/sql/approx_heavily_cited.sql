SELECT citation_patent_id, count(*) AS approx_rows
FROM citations
WHERE citation_patent_id IS NOT NULL
GROUP BY citation_patent_id
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
