WITH notices AS (
    SELECT clean(e.patient_id) AS patient_id, clean(visit_number) AS encounter_id, event_occurred_tz AS notif_ts,
        'HL7' AS source_system, 'HL7_A03' AS notif_type
    FROM hl7_evn e JOIN hl7_pv1 USING (filename, message_id)
    WHERE clean(event_type_code) LIKE '%A03'
    UNION ALL
    SELECT clean(patient_id), trimmed(code) || ':' || strftime(start_iso, '%Y-%m-%d %H:%M:%S'),
        ccda_instant(start_raw), 'CCDA', 'CCDA_DISCHARGE_INST'
    FROM ccda_plan_of_care
)
SELECT coalesce(master_id, patient_id) AS mpi_id, encounter_id, notif_ts, source_system, notif_type
FROM notices LEFT JOIN master_id_claims USING (source_system, patient_id)
