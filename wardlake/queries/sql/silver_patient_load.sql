SELECT coalesce(COLUMNS('^(patient_id|first_name|last_name|middle|prefix|suffix|maiden)$'), 'Unknown'),
    birth_date, death_date,
    coalesce(COLUMNS('^(gender|marital_status|ethnicity|ssn|drivers_license|passport|birthplace)$'), 'Unknown'),
    coalesce(COLUMNS('^(address|city|state|zip|county|fips)$'), 'Unknown'),
    lat, lon, healthcare_expenses, healthcare_coverage, income, source_system,
    coalesce(record_source_id, 'Unknown') AS record_source_id
FROM patient_records
