WITH reports AS (
    SELECT clean(patient_id) AS patient_id, 'HL7' AS source_system, clean(observation_id_code) AS code,
        hl7_instant(observation_dt_raw) AS observed_ts, clean(observation_value) AS value, clean(units_code) AS unit,
        clean(observation_id_text) AS description
    FROM hl7_obx
    UNION ALL
    SELECT clean(patient_id), 'CCDA', clean(code), ccda_instant(start_raw), clean(value), clean(unit), clean(description)
    FROM ccda_observations
    UNION ALL
    SELECT field_values[2], 'CSV', field_values[5], csv_instant(field_values[1]), field_values[7], field_values[8],
        field_values[6]
    FROM csv_bronze_load WHERE entity = 'observations'
)
SELECT coalesce(master_id, patient_id) AS mpi_id, source_system, code, observed_ts, value, unit,
    min(description) AS description,
    try_cast(regexp_extract(value, '^([+-]?\d+(\.\d{1,7})?)\d*$', 1) AS DECIMAL(18, 6)) AS value_numeric,
    count(*) AS report_count
FROM reports LEFT JOIN master_id_claims USING (source_system, patient_id)
GROUP BY 1, 2, 3, 4, 5, 6
