SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 1) AS set_id, field(line, 2) AS source, field(line, 3) AS comment
FROM tied_lines
WHERE segment_type = 'NTE'
