SELECT md5(trimmed(r.placer_order_number) || 'CANCELLED') AS error_id,
    md5(coalesce(trimmed(r.patient_id), '')) AS patient_key,
    coalesce(hl7_wall(r.observation_dt_raw), hl7_wall(c.transaction_dt_raw)) AS incident_datetime,
    'PROCEDURE' AS error_type, 'ORDER_CANCELLED' AS error_rule_code, NULL::VARCHAR AS severity,
    NULL::VARCHAR AS reaction, clean(c.ordering_provider_id) AS ordering_provider_id, NULL::VARCHAR AS condition_code,
    'HL7' AS source_system
FROM hl7_obr r LEFT JOIN hl7_orc c ON clean(c.placer_order_number) = clean(r.placer_order_number)
WHERE clean(r.result_status) IN ('X', 'x')
