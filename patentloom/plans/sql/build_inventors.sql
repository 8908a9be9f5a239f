SELECT inventor_id, name, city, state, country FROM inventors
