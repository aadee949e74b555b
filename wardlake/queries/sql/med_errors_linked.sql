SELECT * EXCLUDE (admit_ts) REPLACE (
    coalesce(severity, 'UNKNOWN') AS severity, coalesce(reaction, 'UNKNOWN') AS reaction,
    coalesce(ordering_provider_id, 'UNKNOWN') AS ordering_provider_id)
FROM error_encounters
