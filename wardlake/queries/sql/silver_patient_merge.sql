WITH picks AS (
    SELECT * FROM patient_records
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, is_history
        ORDER BY list_position(['CSV', 'HL7', 'CCDA'], source_system), record_source_id DESC NULLS LAST,
            file_name DESC, line_number DESC) = 1
), merged AS (
    SELECT patient_id, any_value(COLUMNS(* EXCLUDE (patient_id, is_history)) ORDER BY is_history),
        CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(is_history) THEN 'kept' ELSE 'inserted' END AS last_action
    FROM picks GROUP BY patient_id
)
SELECT coalesce(COLUMNS('^(patient_id|first_name|last_name|middle|prefix|suffix|maiden)$'), 'Unknown'),
    birth_date, death_date,
    coalesce(COLUMNS('^(gender|marital_status|ethnicity|ssn|drivers_license|passport|birthplace)$'), 'Unknown'),
    coalesce(COLUMNS('^(address|city|state|zip|county|fips)$'), 'Unknown'),
    lat, lon, healthcare_expenses, healthcare_coverage, income, source_system,
    coalesce(record_source_id, 'Unknown') AS record_source_id, last_action
FROM merged
