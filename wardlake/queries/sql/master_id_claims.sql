WITH claims AS (
    SELECT 'HL7' AS source_system, clean(hl7_patient_id) AS patient_id, mpi_id FROM patient_xref
    UNION ALL SELECT 'CSV', clean(csv_patient_id), mpi_id FROM patient_xref
    UNION ALL SELECT 'CCDA', clean(ccda_patient_id), mpi_id FROM patient_xref
    UNION ALL
    SELECT 'CCDA', clean(x.csv_patient_id), x.mpi_id FROM patient_xref x
    WHERE NOT EXISTS (SELECT 1 FROM patient_xref own WHERE clean(own.ccda_patient_id) = clean(x.csv_patient_id))
)
SELECT source_system, patient_id, min(mpi_id) AS master_id, count(*) AS claims FROM claims GROUP BY ALL
