SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 1) AS set_id, field(line, 2) AS coding_method,
    part(line, 3, 1) AS diagnosis_code, part(line, 3, 2) AS diagnosis_text, part(line, 3, 3) AS diagnosis_system,
    field(line, 4) AS diagnosis_desc,
    field(line, 5) AS diagnosis_dt_raw, hl7_instant(diagnosis_dt_raw) AS diagnosis_dt_tz,
    field(line, 6) AS diagnosis_type
FROM tied_lines
WHERE segment_type = 'DG1'
