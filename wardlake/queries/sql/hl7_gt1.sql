SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 1) AS set_id, part(line, 3, 1) AS guarantor_last_name, part(line, 3, 2) AS guarantor_first_name,
    part(line, 3, 3) AS guarantor_middle_name,
    part(line, 5, 1) AS guarantor_street_1, part(line, 5, 2) AS guarantor_street_2,
    part(line, 5, 3) AS guarantor_city, part(line, 5, 4) AS guarantor_state, part(line, 5, 5) AS guarantor_postal,
    field(line, 6) AS guarantor_phone_home, field(line, 7) AS guarantor_phone_business,
    field(line, 8) AS guarantor_dob_raw, hl7_instant(guarantor_dob_raw) AS guarantor_dob_tz,
    field(line, 9) AS guarantor_sex, field(line, 11) AS guarantor_relationship, field(line, 12) AS guarantor_ssn
FROM tied_lines
WHERE segment_type = 'GT1'
