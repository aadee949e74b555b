SELECT error_id, encounter_id AS encounter_key, e.* EXCLUDE (error_id, in_horizon), admit_ts
FROM med_errors e
LEFT JOIN silver_encounters ON md5(patient_id) = patient_key
    AND incident_datetime >= admit_ts - INTERVAL 48 HOUR
    AND incident_datetime <= coalesce(discharge_ts, admit_ts) + INTERVAL 48 HOUR
