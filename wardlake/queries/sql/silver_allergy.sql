WITH worded AS (
    SELECT *, regexp_replace(lower(display_raw), '\s*\((substance|organism|finding)\)\s*', '', 'g') AS display
    FROM allergy_events
), normalized AS (
    SELECT mpi_id, code, event_dt, source_system, display AS standard_display,
        CASE
            WHEN lower(display_raw) SIMILAR TO 'der ?[fp] ?[0-9]' THEN 'house dust mite'
            WHEN lower(display_raw) SIMILAR TO 'ara ?h ?[0-9]' THEN 'peanut'
            WHEN lower(display_raw) SIMILAR TO '(can ?f|fel ?d) ?[0-9]' THEN 'animal dander'
            WHEN lower(display_raw) SIMILAR TO '(jug ?r|che ?a) ?[0-9]' THEN 'tree nut'
            WHEN lower(display_raw) SIMILAR TO 'pen ?n ?[0-9]' THEN 'mold'
            ELSE display
        END AS display_group,
        CASE
            WHEN category_raw LIKE '%medic%' OR category_raw LIKE '%drug%' THEN 'medication'
            WHEN category_raw LIKE '%food%' THEN 'food'
            WHEN category_raw LIKE '%env%' THEN 'environment'
            ELSE coalesce(category_raw, 'unknown')
        END AS category,
        CASE
            WHEN severity_raw ILIKE 'sev%' THEN 'SEVERE'
            WHEN severity_raw ILIKE 'mod%' THEN 'MODERATE'
            WHEN severity_raw ILIKE 'mild%' THEN 'MILD'
            ELSE 'UNKNOWN'
        END AS severity,
        reaction_text, patient_source_id, patient_id, code_system
    FROM worded WHERE source_system <> 'CCDA'
    UNION ALL
    SELECT mpi_id, code, event_dt, source_system, display_raw, coalesce(code_system, 'SUBSTANCE'), 'UNKNOWN', 'UNKNOWN',
        reaction_text, patient_source_id, patient_id, code_system
    FROM worded WHERE source_system = 'CCDA'
)
SELECT * FROM normalized
QUALIFY row_number() OVER (
    PARTITION BY mpi_id, code, event_dt, source_system
    ORDER BY standard_display, display_group, category, severity, reaction_text, patient_source_id, patient_id,
        code_system) = 1
