WITH rules(rule_id, drug, diagnosis) AS (
    VALUES ('CONTRA_RULE_001', '314076', '314529007'), ('CONTRA_RULE_002', '106892', '73595000'),
        ('CONTRA_RULE_003', '310798', '160903007')
)
SELECT md5(m.patient_key || upper(m.term) || diagnosis || 'CONTRA') AS error_id, m.patient_key,
    m.start_dt AS incident_datetime, 'MEDICATION' AS error_type, rule_id AS error_rule_code,
    NULL::VARCHAR AS severity, NULL::VARCHAR AS reaction, NULL::VARCHAR AS ordering_provider_id,
    d.term AS condition_code, 'UNIFIED' AS source_system
FROM med_error_inputs d
JOIN rules ON upper(d.term) = upper(diagnosis)
JOIN med_error_inputs m ON m.patient_key = d.patient_key
WHERE d.kind = 'diagnosis' AND m.kind = 'medication' AND contains(m.term, drug)
