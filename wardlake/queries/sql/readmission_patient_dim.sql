SELECT patient_id, first_name || ' ' || last_name AS patient_name, gender, city, state,
    birth_date::DATE AS date_of_birth,
    CASE
        WHEN upper(gender) IN ('M', 'MALE') THEN 'MALE'
        WHEN upper(gender) IN ('F', 'FEMALE') THEN 'FEMALE'
        WHEN upper(gender) IN ('O', 'OTHER', 'NON-BINARY', 'NB') THEN 'OTHER'
        WHEN upper(gender) IN ('U', 'UNKNOWN', 'UNSPECIFIED') THEN 'UNKNOWN'
        ELSE upper(gender)
    END AS gender_norm,
    year(birth_date)::INT AS dob_year, month(birth_date)::INT AS dob_month, day(birth_date)::INT AS dob_day,
    strftime(birth_date, '%Y%m%d')::INT AS dob_date_key
FROM silver_patient_merge
WHERE patient_id IN (SELECT patient_id FROM readmission_fact)
