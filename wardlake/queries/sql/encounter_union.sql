WITH visits AS (
    SELECT clean(patient) AS patient_id, clean(id) AS encounter_id, 'CSV' AS source_system,
        clean(encounterclass) AS encounter_class,
        csv_instant(start_raw) AS admit_ts, csv_instant(stop_raw) AS discharge_ts,
        clean(organization) AS facility_id, clean(provider) AS provider_id, clean(payer) AS payer_id
    FROM encounters
    UNION ALL
    SELECT clean(patient_id), clean(visit_number), 'HL7', clean(patient_class), admit_dt_tz, discharge_dt_tz,
        clean(loc_facility), clean(attending_id), NULL
    FROM hl7_pv1
    UNION ALL
    SELECT clean(patient_id), trimmed(code) || ':' || strftime(start_iso, '%Y-%m-%d %H:%M:%S'), 'CCDA', NULL,
        ccda_instant(start_raw), ccda_instant(stop_raw), NULL, NULL, NULL
    FROM ccda_encounters
)
SELECT coalesce(master_id, patient_id) AS mpi_id, encounter_id, source_system, encounter_class, admit_ts, discharge_ts,
    facility_id, provider_id, payer_id
FROM visits LEFT JOIN master_id_claims USING (source_system, patient_id)
