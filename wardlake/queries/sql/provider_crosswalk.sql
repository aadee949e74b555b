WITH doctors AS (
    SELECT coalesce(clean(attending_id), clean(referring_id), clean(consulting_id), clean(admitting_id)) AS id,
        upper(coalesce(clean(attending_last_name), clean(referring_last_name), clean(consulting_last_name),
            clean(admitting_last_name))) AS surname,
        upper(coalesce(clean(attending_first_name), clean(referring_first_name), clean(consulting_first_name),
            clean(admitting_first_name))) AS given,
        clean(loc_facility) AS organization
    FROM hl7_pv1
), candidates AS (
    SELECT 'HL7' AS feed, id, concat_ws(', ', surname, given) AS name, organization,
        concat(surname, '|', given, '|', organization) AS match_key
    FROM doctors WHERE id IS NOT NULL
    UNION ALL
    SELECT 'CSV', field_values[1], upper(field_values[3]), field_values[2],
        concat(upper(field_values[3]), '|', field_values[2])
    FROM csv_bronze_load WHERE entity = 'providers'
)
SELECT md5('PROV:' || md5(match_key)) AS mpi_provider_id,
    max(id) FILTER (feed = 'HL7') AS hl7_provider_id, max(id) FILTER (feed = 'CSV') AS csv_provider_id,
    max(name) AS provider_name, max(organization) AS organization_id,
    string_agg(DISTINCT feed, '>' ORDER BY feed) AS source_priority
FROM candidates GROUP BY match_key
