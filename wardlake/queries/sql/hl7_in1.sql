SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 1) AS set_id, part(line, 2, 1) AS plan_id_code, part(line, 2, 2) AS plan_id_desc,
    part(line, 3, 1) AS company_id_code, part(line, 3, 2) AS company_id_desc, field(line, 4) AS company_name,
    part(line, 5, 1) AS company_street_1, part(line, 5, 2) AS company_street_2, part(line, 5, 3) AS company_city,
    part(line, 5, 4) AS company_state, part(line, 5, 5) AS company_postal,
    field(line, 6) AS company_contact_person, field(line, 7) AS company_phone, field(line, 9) AS group_name,
    part(line, 15, 1) AS plan_type_code, part(line, 15, 2) AS plan_type_desc,
    part(line, 16, 1) AS insured_last_name, part(line, 16, 2) AS insured_first_name,
    part(line, 16, 3) AS insured_middle_name, field(line, 17) AS insured_relationship,
    field(line, 18) AS insured_dob_raw, hl7_instant(insured_dob_raw) AS insured_dob_tz,
    part(line, 19, 1) AS insured_street_1, part(line, 19, 2) AS insured_street_2, part(line, 19, 3) AS insured_city,
    part(line, 19, 4) AS insured_state, part(line, 19, 5) AS insured_postal,
    field(line, 20) AS assign_benefits, field(line, 21) AS coordination_of_benefits,
    field(line, 24) AS notice_admission_dt_raw, hl7_instant(notice_admission_dt_raw) AS notice_admission_dt_tz
FROM tied_lines
WHERE segment_type = 'IN1'
