SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 1) AS set_id, field(line, 2) AS placer_order_number, field(line, 3) AS filler_order_number,
    part(line, 4, 1) AS usi_code, part(line, 4, 2) AS usi_text, part(line, 4, 3) AS usi_system,
    field(line, 5) AS priority,
    field(line, 7) AS observation_dt_raw, hl7_instant(observation_dt_raw) AS observation_dt_tz,
    field(line, 25) AS result_status
FROM tied_lines
WHERE segment_type = 'OBR'
