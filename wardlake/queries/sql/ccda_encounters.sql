SELECT file_name, patient_id, document_id, start_raw, stop_raw, start_iso, stop_iso, description, code_system, code
FROM ccda_statements WHERE record_type = 'encounters'
