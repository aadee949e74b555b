SELECT *, coalesce(incident_datetime BETWEEN TIMESTAMP '2008-01-01' AND TIMESTAMP '2025-01-01', false) AS in_horizon
FROM (FROM drug_allergy_conflicts UNION ALL FROM cancelled_orders UNION ALL FROM drug_contraindications)
QUALIFY row_number() OVER (
    PARTITION BY error_id
    ORDER BY incident_datetime DESC NULLS LAST, patient_key, error_rule_code, severity, reaction, ordering_provider_id,
        condition_code) = 1
