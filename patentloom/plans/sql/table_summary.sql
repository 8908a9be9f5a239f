SELECT
    (SELECT count(*) FROM patents) AS total_patents,
    (SELECT count(*) FROM inventors) AS total_inventors,
    (SELECT count(*) FROM companies) AS total_companies,
    (SELECT count(*) FROM patent_links) AS total_links
