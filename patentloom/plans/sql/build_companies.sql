SELECT company_id, name, type, city, state, country FROM companies
