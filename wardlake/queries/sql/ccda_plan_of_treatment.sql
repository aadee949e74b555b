SELECT file_name, patient_id, document_id, start_raw, stop_raw, start_iso, stop_iso, description, code_system, code
FROM xml_statements WHERE is_current AND record_type = 'plan_of_treatment'
