SELECT mpi_id, event_dt,
    regexp_replace(upper(coalesce(standard_display, display_group, code, 'UNKNOWN')),
        '\s*\((SUBSTANCE|ORGANISM|FINDING)\)\s*', '', 'g') AS agent_norm,
    code, standard_display, display_group, category, severity AS severity_bkt,
    coalesce(
        lower(category) IN ('drug allergy', 'medication', 'miscellaneous contraindication')
        OR lower(standard_display) IN ('amoxicillin', 'penicillin', 'ibuprofen', 'aspirin', 'metformin', 'lisinopril',
            'atorvastatin', 'warfarin', 'codeine'),
        false)::INT AS is_drug_event,
    source_system
FROM silver_allergy
WHERE event_dt IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mpi_id, event_dt::DATE, agent_norm
    ORDER BY event_dt DESC, is_drug_event DESC, source_system, code, severity, category, standard_display,
        display_group) = 1
