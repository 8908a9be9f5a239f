SELECT company_id, companies.name AS company, count(DISTINCT patent_id) AS owned_patents,
    owned_patents - coalesce(any_value(total_patents), 0) AS uncredited_patents,
    100 * uncredited_patents / owned_patents AS uncredited_pct
FROM assignee_rows JOIN companies USING (company_id) LEFT JOIN ranked_companies USING (company_id)
GROUP BY company_id, companies.name
HAVING uncredited_patents > 0
