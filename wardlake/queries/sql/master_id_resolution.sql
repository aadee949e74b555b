SELECT source_system, patient_id, coalesce(master_id, patient_id) AS mpi_id, coalesce(claims, 0) AS master_ids,
    count(*) AS encounter_rows
FROM silver_encounters LEFT JOIN master_id_claims USING (source_system, patient_id)
WHERE patient_id IS NOT NULL
GROUP BY ALL
