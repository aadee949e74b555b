SELECT * EXCLUDE (admit_ts) FROM error_encounters
QUALIFY row_number() OVER (
    PARTITION BY error_id ORDER BY abs(epoch(incident_datetime) - epoch(admit_ts)), encounter_key) = 1
