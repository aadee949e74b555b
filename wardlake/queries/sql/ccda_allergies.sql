SELECT file_name, patient_id, document_id, start_raw, stop_raw, start_iso, stop_iso,
    description AS substance_desc, code_system AS substance_code_system, code AS substance_code,
    '' AS reaction_desc, '' AS reaction_code_system, '' AS reaction_code, '' AS severity
FROM ccda_statements WHERE record_type = 'allergies'
