SELECT encounter_id, patient_id, admit_ts, discharge_ts, source_system,
    CASE
        WHEN encounter_class IN ('I', 'IP', 'INPATIENT') THEN 'INPATIENT'
        WHEN encounter_class IN ('O', 'OP', 'OUTPATIENT') THEN 'OUTPATIENT'
        WHEN encounter_class IN ('E', 'ED', 'EMERGENCY') THEN 'EMERGENCY'
        WHEN encounter_class IN ('OBS', 'OBSERVATION') THEN 'OBSERVATION'
        ELSE 'UNKNOWN'
    END AS class_norm,
    (floor(epoch(discharge_ts) / 60) - floor(epoch(admit_ts) / 60)) / 1440 AS los_days
FROM silver_encounters
