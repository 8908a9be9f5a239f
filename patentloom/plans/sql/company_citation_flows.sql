WITH owners AS (SELECT patent_id, company_id FROM patent_owners JOIN companies USING (company_id))
SELECT a.company_id AS citing_company_id, b.company_id AS cited_company_id, count(*) AS citations,
    count(DISTINCT cited) AS cited_patents,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY a.company_id) AS share_pct
FROM edges JOIN owners AS a ON a.patent_id = citing JOIN owners AS b ON b.patent_id = cited
GROUP BY a.company_id, b.company_id
