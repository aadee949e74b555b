WITH candidates AS (
    SELECT 'HL7' AS feed, coalesce(clean(plan_id_code), clean(company_id_code)) AS id,
        upper(coalesce(clean(plan_id_desc), clean(company_name), '')) AS name
    FROM hl7_in1 WHERE id IS NOT NULL
    UNION ALL
    SELECT 'CSV', field_values[1], coalesce(upper(field_values[2]), '') FROM csv_bronze_load WHERE entity = 'payers'
)
SELECT md5('PAY:' || md5(name)) AS mpi_payer_id,
    max(id) FILTER (feed = 'HL7') AS hl7_payer_id, max(id) FILTER (feed = 'CSV') AS csv_payer_id,
    name AS payer_name, string_agg(DISTINCT feed, '>' ORDER BY feed) AS source_priority
FROM candidates GROUP BY name
