SELECT mpi_id, code, event_dt, patient_source_id, standard_display, display_group, category, severity, source_system
FROM silver_allergy WHERE source_system = 'HL7'
ORDER BY event_dt DESC NULLS LAST, mpi_id, code
LIMIT 20
