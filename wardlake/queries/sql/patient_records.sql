WITH numbers AS (
    SELECT * REPLACE (
        nullif(regexp_extract(trimmed(lat), '^[+-]?(\d+\.?\d*|\.\d+)$'), '') AS lat,
        nullif(regexp_extract(trimmed(lon), '^[+-]?(\d+\.?\d*|\.\d+)$'), '') AS lon,
        nullif(regexp_extract(trimmed(income), '^[+-]?(\d+\.?\d*|\.\d+)$'), '') AS income,
        nullif(regexp_extract(trimmed(healthcare_expenses), '^[+-]?(\d+\.?\d*|\.\d+)$'), '') AS healthcare_expenses,
        try_cast(nullif(regexp_extract(trimmed(healthcare_coverage), '^[+-]?(\d+\.?\d*|\.\d+)$'), '')
            AS DECIMAL(34, 14)) AS healthcare_coverage)
    FROM patients
)
SELECT clean(id) AS patient_id, clean(first_name) AS first_name, clean(last_name) AS last_name, NULL::VARCHAR AS middle,
    clean(prefix) AS prefix, clean(suffix) AS suffix, clean(maiden) AS maiden,
    csv_wall(birthdate) AS birth_date, csv_wall(deathdate) AS death_date,
    clean(gender) AS gender, clean(marital) AS marital_status, clean(ethnicity) AS ethnicity, clean(ssn) AS ssn,
    clean(drivers) AS drivers_license, clean(passport) AS passport, clean(birthplace) AS birthplace,
    clean(address) AS address, clean(city) AS city, clean(state) AS state, clean(zip) AS zip, clean(county) AS county,
    clean(fips) AS fips, try_cast(lat AS DECIMAL(9, 6)) AS lat, try_cast(lon AS DECIMAL(9, 6)) AS lon,
    try_cast(healthcare_expenses AS DECIMAL(18, 2)) AS healthcare_expenses,
    try_cast(healthcare_coverage * if(healthcare_coverage > 1, 0.01, 1.00) AS DECIMAL(18, 4)) AS healthcare_coverage,
    try_cast(income AS DECIMAL(18, 2)) AS income,
    'CSV' AS source_system, 'CSV:patients.csv|' || clean(id) AS record_source_id,
    src_filename AS file_name, src_row_number AS line_number, src_filename < 'csv/2024' AS is_history
FROM numbers
UNION ALL BY NAME
SELECT clean(patient_id) AS patient_id, clean(first_name) AS first_name, clean(last_name) AS last_name,
    dob_date::TIMESTAMP AS birth_date, clean(sex) AS gender, clean(street_1 || street_2) AS address,
    clean(city) AS city, clean(state) AS state, clean(postal_code) AS zip,
    'HL7' AS source_system, 'HL7:PID|' || clean(message_id) AS record_source_id,
    filename AS file_name, file_row_number AS line_number, load_ts < TIMESTAMP '2024-01-01' AS is_history
FROM hl7_pid JOIN hl7_lines USING (filename, file_row_number)
UNION ALL BY NAME
SELECT patient_id_extension AS patient_id, given_name AS first_name, family_name AS last_name,
    date_of_birth::TIMESTAMP AS birth_date, gender_code AS gender, ethnicity_code AS ethnicity,
    street_address_line AS address, city, state, postal_code AS zip,
    'CCDA' AS source_system, 'CCDA:V_PATIENT_DEMOGRAPHICS|' || patient_id_extension AS record_source_id,
    file_name, load_ts < TIMESTAMP '2024-01-01' AS is_history
FROM ccda_demographics JOIN (SELECT file_name, max(load_ts) AS load_ts FROM ccda_docs GROUP BY ALL) USING (file_name)
