SELECT year, count(*) AS patents, count(filing_date) AS with_filing_date,
    count(*) FILTER (filing_date > grant_date) AS filed_after_grant,
    count(*) FILTER (patent_id IN (SELECT patent_id FROM patent_links)) AS with_inventor,
    count(*) FILTER (patent_id IN (SELECT patent_id FROM patent_owners)) AS with_company,
    count(*) FILTER (patent_id IN (SELECT patent_id FROM patent_classes)) AS with_class,
    count(*) FILTER (patent_id IN (SELECT patent_id FROM citations)) AS with_citation
FROM patents
GROUP BY year
