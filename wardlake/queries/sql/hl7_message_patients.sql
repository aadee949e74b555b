SELECT DISTINCT filename, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    first_id_list AS patient_id_list
FROM tied_lines
WHERE message_id IS NOT NULL
