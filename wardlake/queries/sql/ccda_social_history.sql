SELECT file_name, patient_id, document_id, start_raw, stop_raw, start_iso, stop_iso, description, code_system, code,
    value, unit
FROM ccda_statements WHERE record_type = 'social_history'
