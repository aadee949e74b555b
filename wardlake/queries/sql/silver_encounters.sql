SELECT clean(id) AS encounter_id, clean(patient) AS patient_id, csv_wall(start_raw) AS admit_ts,
    csv_wall(stop_raw) AS discharge_ts, upper(clean(encounterclass)) AS encounter_class,
    NULL::VARCHAR AS preadmit_number, NULL::VARCHAR AS facility_id, 'CSV' AS source_system
FROM encounters
UNION ALL
SELECT clean(visit_number), clean(patient_id), hl7_wall(admit_dt_raw), hl7_wall(discharge_dt_raw),
    upper(clean(patient_class)), clean(preadmit_number), clean(loc_facility), 'HL7'
FROM hl7_pv1
UNION ALL
SELECT md5(concat(clean(document_id), '|', strftime(start_iso, '%Y-%m-%d %H:%M:%S'))), clean(patient_id),
    start_iso, stop_iso, 'OUTPATIENT', NULL, NULL, 'CCDA'
FROM ccda_encounters
