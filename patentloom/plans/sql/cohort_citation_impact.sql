WITH cited_patents AS (
    SELECT patent_id, year, lead_class, count(citing) AS cites_received
    FROM patents JOIN lead_classes USING (patent_id) LEFT JOIN edges ON cited = patent_id
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER cohort AS cohort_size,
    cites_received / nullif(avg(cites_received) OVER cohort, 0) AS relative_impact,
    rank() OVER (cohort ORDER BY cites_received DESC) AS rank_in_cohort
FROM cited_patents
WINDOW cohort AS (PARTITION BY year, lead_class)
