WITH entries AS (
    SELECT 'provider' AS crosswalk, mpi_provider_id AS master_id, hl7_provider_id AS hl7_id, csv_provider_id AS csv_id,
        provider_name AS name, organization_id, NULL AS city, NULL AS state, source_priority
    FROM provider_crosswalk
    UNION ALL
    SELECT 'facility', mpi_facility_id, hl7_facility_id, csv_facility_id, facility_name, NULL, city, state,
        source_priority
    FROM facility_crosswalk
    UNION ALL
    SELECT 'payer', mpi_payer_id, hl7_payer_id, csv_payer_id, payer_name, NULL, NULL, NULL, source_priority
    FROM payer_crosswalk
), counted AS (
    SELECT *, CASE WHEN name <> '' THEN count(*) OVER (PARTITION BY crosswalk, name) END AS name_count FROM entries
)
SELECT crosswalk, master_id, finding, hl7_id, csv_id, name, organization_id, city, state, source_priority, name_count
FROM counted, (VALUES ('blank_name'), ('hl7_only'), ('shared_name')) AS kinds(finding)
WHERE CASE finding
    WHEN 'blank_name' THEN coalesce(name, '') = ''
    WHEN 'hl7_only' THEN source_priority = 'HL7' AND csv_id IS NULL
    ELSE name_count > 1 END
