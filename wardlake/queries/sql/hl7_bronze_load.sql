SELECT filename, file_row_number, segment_type, message_id, patient_id, patient_id_type, patient_id_auth,
    patient_id_facility
FROM tied_lines
