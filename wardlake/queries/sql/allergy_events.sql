WITH noted AS (
    SELECT clean(patient_id) AS patient_id, clean(patient_id) AS patient_source_id, id_dt_ntz AS event_dt,
        clean(allergen_code) AS code, clean(allergen_code_system) AS code_system,
        coalesce(clean(allergen_text), clean(allergen_code)) AS display_raw,
        lower(clean(allergy_type_desc)) AS category_raw, clean(severity_desc) AS severity_raw,
        coalesce(clean(reaction_first), clean(reaction_raw)) AS reaction_text, 'HL7' AS source_system
    FROM hl7_al1
    UNION ALL
    SELECT clean(patient), clean(patient),
        coalesce(csv_wall(start_raw),
            from_digits(regexp_extract(regexp_replace(start_raw, '\D', '', 'g'), '^\d{14}$'))),
        clean(code), clean(code_system), clean(description), lower(coalesce(clean(allergy_type), clean(category))),
        NULL, NULL, 'CSV'
    FROM allergies
    UNION ALL
    SELECT clean(patient_id), clean(document_id), start_iso, clean(substance_code), clean(substance_code_system),
        clean(substance_desc), NULL, NULL, NULL, 'CCDA'
    FROM ccda_allergies
)
SELECT coalesce(master_id, CASE noted.source_system
        WHEN 'HL7' THEN coalesce('MPI-HL7-' || noted.patient_id, 'MPI-UNKNOWN')
        WHEN 'CSV' THEN 'MPI-CSV-' || noted.patient_id
        ELSE coalesce(noted.patient_id, 'MPI-CCDA-UNKNOWN')
    END) AS mpi_id, noted.*
FROM noted LEFT JOIN master_id_claims USING (source_system, patient_id)
