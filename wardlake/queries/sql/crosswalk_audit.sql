WITH names AS (
    SELECT 'provider' AS crosswalk, source_priority, provider_name AS name FROM provider_crosswalk
    UNION ALL SELECT 'facility', source_priority, facility_name FROM facility_crosswalk
    UNION ALL SELECT 'payer', source_priority, payer_name FROM payer_crosswalk
)
SELECT crosswalk, source_priority, count(*) AS row_count, count(*) FILTER (coalesce(name, '') = '') AS blank_names,
    count(*) FILTER (name <> '' AND uses > 1) AS shared_names
FROM (SELECT *, count(*) OVER (PARTITION BY crosswalk, name) AS uses FROM names)
GROUP BY crosswalk, source_priority
