WITH candidates AS (
    SELECT 'CSV' AS feed, field_values[1] AS id, coalesce(upper(field_values[2]), '') AS name,
        coalesce(upper(field_values[4]), '') AS city, coalesce(upper(field_values[5]), '') AS state
    FROM csv_bronze_load WHERE entity = 'organizations'
    UNION ALL
    SELECT 'HL7', clean(loc_facility), coalesce(upper(clean(loc_description)), ''), NULL, NULL
    FROM hl7_pv1 WHERE clean(loc_facility) IS NOT NULL
)
SELECT md5('FAC:' || md5(name)) AS mpi_facility_id,
    max(id) FILTER (feed = 'HL7') AS hl7_facility_id, max(id) FILTER (feed = 'CSV') AS csv_facility_id,
    name AS facility_name, max(city) AS city, max(state) AS state,
    string_agg(DISTINCT feed, '>' ORDER BY feed) AS source_priority
FROM candidates GROUP BY name
