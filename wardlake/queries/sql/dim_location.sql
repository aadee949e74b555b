SELECT DISTINCT md5(city || '|' || state) AS location_key, city, state FROM immunization_union
