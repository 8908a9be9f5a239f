SELECT 'company' AS entity, company_id AS entity_id, name, type, city, state, country, delivery = 1 AS is_new
FROM all_companies
UNION ALL SELECT 'inventor', inventor_id, name, NULL, city, state, country, delivery = 1 FROM all_inventors
