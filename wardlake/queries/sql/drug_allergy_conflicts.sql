SELECT md5(concat(m.patient_key, upper(m.term), lower(a.term), a.reaction, a.severity)) AS error_id, m.patient_key,
    m.start_dt AS incident_datetime, 'MEDICATION' AS error_type, 'DRUG_ALLERGY_CONFLICT' AS error_rule_code,
    a.severity, a.reaction, NULL::VARCHAR AS ordering_provider_id, NULL::VARCHAR AS condition_code,
    'UNIFIED' AS source_system
FROM med_error_inputs m JOIN med_error_inputs a ON a.patient_key = m.patient_key
WHERE m.kind = 'medication' AND a.kind = 'allergy' AND contains(upper(m.term), upper(a.term))
