WITH placed AS (
    SELECT patent_id, company_id, inventors.country AS inventor_country, companies.country AS company_country,
        count(DISTINCT patent_id) OVER (PARTITION BY inventors.country) AS invented
    FROM patent_links JOIN inventors USING (inventor_id) JOIN companies USING (company_id)
    WHERE inventors.country IS NOT NULL AND companies.country IS NOT NULL
)
SELECT inventor_country, company_country, count(DISTINCT patent_id) AS patents,
    count(DISTINCT company_id) AS companies, 100 * count(DISTINCT patent_id) / invented AS share_pct
FROM placed
GROUP BY inventor_country, company_country, invented
