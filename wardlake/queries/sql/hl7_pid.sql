SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 3) AS patient_id_list,
    part(line, 5, 1) AS last_name, part(line, 5, 2) AS first_name, part(line, 5, 3) AS middle_name,
    field(line, 7) AS dob_raw,
    from_digits(left(dob_raw, 8))::DATE AS dob_date,
    coalesce(from_digits(regexp_extract(dob_raw, '^\d{14}')), dob_date::TIMESTAMP) AS dob_ntz,
    hl7_instant(dob_raw) AS dob_tz,
    field(line, 8) AS sex,
    part(line, 11, 1) AS street_1, part(line, 11, 2) AS street_2, part(line, 11, 3) AS city,
    part(line, 11, 4) AS state, part(line, 11, 5) AS postal_code, part(line, 11, 6) AS country
FROM tied_lines
WHERE segment_type = 'PID'
