UNPIVOT (
    SELECT
        (SELECT count(*) - count(DISTINCT patent_id) FROM patents) AS patents_pk,
        (SELECT count(*) - count(DISTINCT inventor_id) FROM inventors) AS inventors_pk,
        (SELECT count(*) - count(DISTINCT company_id) FROM companies) AS companies_pk,
        (SELECT count(*) - count(name) FROM inventors) AS inventors_name,
        (SELECT count(*) - count(name) FROM companies) AS companies_name,
        (SELECT count(patent_id) FROM patent_links ANTI JOIN patents USING (patent_id)) AS links_patent_fk,
        (SELECT count(inventor_id) FROM patent_links ANTI JOIN inventors USING (inventor_id)) AS links_inventor_fk,
        (SELECT count(company_id) FROM patent_links ANTI JOIN companies USING (company_id)) AS links_company_fk,
        (SELECT count(patent_id) FROM classifications ANTI JOIN patents USING (patent_id))
            AS classifications_patent_fk,
        (SELECT count(patent_id) FROM citations ANTI JOIN patents USING (patent_id)) AS citations_patent_fk
) ON COLUMNS(*) INTO NAME check_name VALUE violations
