SELECT location_id, city, state, country FROM locations
