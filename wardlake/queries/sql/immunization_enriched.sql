SELECT patient_id, patient_name, gender, city, state, organization_id, provider_id, encounter_id, imm_date, code,
    clinical_group, vaccine_name
FROM immunization_union JOIN dim_vaccine USING (code)
WHERE imm_date IS NOT NULL
