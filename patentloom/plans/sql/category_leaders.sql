WITH shares AS (
    SELECT mainclass_id, company_id, name, count(*) AS patents,
        count(*) / sum(count(*)) OVER (PARTITION BY mainclass_id) AS share
    FROM patent_owners JOIN companies USING (company_id) JOIN patent_classes USING (patent_id)
    GROUP BY mainclass_id, company_id, name
)
SELECT mainclass_id, row_number() OVER (PARTITION BY mainclass_id ORDER BY patents DESC, company_id) AS position,
    company_id, name AS company, patents, share,
    sum(share * share) OVER (PARTITION BY mainclass_id) AS concentration
FROM shares
QUALIFY position <= 3
