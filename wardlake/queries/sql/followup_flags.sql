SELECT n.*, coalesce(hours_to_contact <= 168, false)::INT AS followup_flag,
    (EXISTS (SELECT 1 FROM readmit_pairs p WHERE p.mpi_id = n.mpi_id AND p.prior_enc_id = n.encounter_id))::INT
        AS readmit_flag
FROM followup_first_contacts n
