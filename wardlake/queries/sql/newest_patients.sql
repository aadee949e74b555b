SELECT clean(id) AS id, clean(first_name) AS first_name, clean(last_name) AS last_name,
    csv_wall(birthdate)::DATE AS dob, clean(gender) AS sex, clean(city) AS city, clean(state) AS state
FROM patients
QUALIFY row_number() OVER (PARTITION BY clean(patients.id) ORDER BY src_filename DESC, src_row_number DESC) = 1
