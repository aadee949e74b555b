SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 1) AS set_id, field(line, 2) AS value_type, part(line, 3, 1) AS observation_id_code,
    part(line, 3, 2) AS observation_id_text, part(line, 3, 3) AS observation_id_system,
    field(line, 5) AS observation_value, part(line, 6, 1) AS units_code, part(line, 6, 2) AS units_text,
    field(line, 7) AS reference_range, field(line, 8) AS abnormal_flags, field(line, 11) AS result_status,
    field(line, 14) AS observation_dt_raw, hl7_instant(observation_dt_raw) AS observation_dt_tz
FROM tied_lines
WHERE segment_type = 'OBX'
