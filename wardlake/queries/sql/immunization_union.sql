WITH visits AS (
    SELECT clean(id) AS visit, clean(organization) AS organization_id, clean(provider) AS provider_id FROM encounters
    QUALIFY row_number() OVER (PARTITION BY visit ORDER BY src_filename DESC, src_row_number DESC) = 1
), doses AS (
    SELECT clean(patient) AS patient_id, nullif(concat_ws(' ', first_name, last_name), '') AS patient_name,
        sex AS gender, city, state, clean(encounter) AS encounter_id, csv_wall(date_raw)::DATE AS imm_date,
        clean(code) AS code, NULL::VARCHAR AS code_system, clean(description) AS description,
        organization_id, provider_id
    FROM immunizations LEFT JOIN newest_patients ON id = clean(patient) LEFT JOIN visits ON visit = clean(encounter)
    UNION ALL BY NAME
    SELECT clean(patient_id) AS patient_id, start_iso::DATE AS imm_date, clean(code) AS code,
        clean(code_system) AS code_system, clean(description) AS description
    FROM ccda_immunizations
)
SELECT coalesce(COLUMNS('^(patient_id|patient_name|gender|city|state|encounter_id)$'), 'Unknown'),
    imm_date, NULL::TIMESTAMP AS imm_ts,
    coalesce(COLUMNS('^(code|code_system|description|organization_id|provider_id)$'), 'Unknown')
FROM doses
