SELECT coalesce(master_id, clean(patient)) AS mpi_id, clean(encounter) AS encounter_id,
    csv_instant(start_raw) AS contact_ts,
    CASE WHEN upper(coalesce(clean(reasondescription), clean(description)))
        IN ('PHONE', 'CALL', 'OUTREACH', 'FOLLOWUP', 'FOLLOW-UP', 'FOLLOW UP', 'APPT')
        THEN 'FOLLOW_UP' ELSE 'OTHER' END AS contact_type,
    'CSV' AS source_system
FROM careplans LEFT JOIN master_id_claims m ON m.source_system = 'CSV' AND m.patient_id = clean(patient)
