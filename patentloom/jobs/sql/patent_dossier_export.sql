SELECT patents.*,
    coalesce((
        SELECT list({'inventor_id': inventor_id, 'name': name, 'country': country} ORDER BY inventor_id)
        FROM patent_inventors AS own LEFT JOIN inventors USING (inventor_id) WHERE own.patent_id = patents.patent_id
    ), []) AS inventors,
    coalesce((
        SELECT list({'company_id': company_id, 'name': name, 'country': country} ORDER BY company_id)
        FROM patent_owners AS own LEFT JOIN companies USING (company_id) WHERE own.patent_id = patents.patent_id
    ), []) AS companies,
    coalesce((
        SELECT list(mainclass_id ORDER BY mainclass_id) FROM patent_classes AS own WHERE own.patent_id = patents.patent_id
    ), []) AS classes,
    coalesce((SELECT list(cited ORDER BY cited) FROM edges WHERE citing = patent_id), []) AS cited_ids,
    (SELECT count(*) FROM edges WHERE cited = patent_id) AS cites_received
FROM patents
