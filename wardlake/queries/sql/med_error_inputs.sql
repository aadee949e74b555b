WITH terms AS (
    SELECT 'allergy' AS kind, patient_id, standard_display AS term, event_dt AS start_dt, reaction_text AS reaction,
        severity, source_system
    FROM silver_allergy
    UNION ALL
    SELECT 'medication', patient, concat_ws(' ', clean(code), clean(description)),
        csv_wall(start_raw), NULL, NULL, 'CSV'
    FROM medications
    UNION ALL
    SELECT 'medication', patient_id, concat_ws(' ', clean(code), clean(description)), start_iso, NULL, NULL, 'CCDA'
    FROM ccda_medications
    UNION ALL SELECT 'diagnosis', patient, code, NULL, NULL, NULL, 'CSV' FROM conditions
    UNION ALL SELECT 'diagnosis', patient_id, diagnosis_code, NULL, NULL, NULL, 'HL7' FROM hl7_dg1
    UNION ALL SELECT 'diagnosis', patient_id, code, NULL, NULL, NULL, 'CCDA' FROM ccda_problems
)
SELECT kind, md5(clean(patient_id)) AS patient_key, clean(term) AS term, start_dt, reaction, severity, source_system
FROM terms WHERE clean(patient_id) IS NOT NULL
