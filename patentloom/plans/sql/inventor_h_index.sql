WITH cited_patents AS (
    SELECT inventor_id, count(citing) AS cites,
        row_number() OVER (PARTITION BY inventor_id ORDER BY count(citing) DESC) AS position
    FROM patent_inventors JOIN inventors USING (inventor_id) LEFT JOIN edges ON cited = patent_id
    GROUP BY inventor_id, patent_id
)
SELECT inventor_id, count(*) AS patents, sum(cites)::BIGINT AS total_citations,
    count(*) FILTER (cites >= position) AS h_index
FROM cited_patents
GROUP BY inventor_id
