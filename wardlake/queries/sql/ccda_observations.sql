SELECT file_name, patient_id, document_id, record_type, start_raw, start_iso, description, code_system, code,
    value, unit
FROM ccda_statements WHERE record_type IN ('results', 'vitals', 'functional_status')
