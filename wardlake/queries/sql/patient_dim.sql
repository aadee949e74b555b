SELECT mpi_id, clean(hl7_patient_id) AS hl7_patient_id, clean(csv_patient_id) AS csv_patient_id,
    first_name, last_name, dob, sex, city, state
FROM patient_xref LEFT JOIN newest_patients ON id = clean(csv_patient_id)
