-- Each delivery with what is wrong with it, if anything, and its identity.
WITH malformed AS (
    SELECT delivery FROM xml_tokens
    WHERE kind = 'stray' OR (kind = 'text' AND depth = 1 AND clean(token) IS NOT NULL)
        OR (kind NOT IN ('cdata', 'remark')
            AND contains(regexp_replace(token, '&(amp|lt|gt|quot|apos|#\d+|#x[0-9a-fA-F]+)\x3b', '', 'g'), '&'))
    UNION
    SELECT delivery FROM xml_tags
    WHERE depth < 1 OR (kind = 'open' AND (partner IS NULL OR partner.kind <> 'close' OR partner.tag <> tag))
), roots AS (
    SELECT delivery, count(*) AS roots, any_value(name) AS name, any_value(v) AS v
    FROM xml_nodes WHERE parent IS NULL GROUP BY delivery
), ids AS (
    SELECT delivery,
        list({'root': root, 'extension': extension, 'assigning_authority_name': authority} ORDER BY node) AS ids,
        first(extension ORDER BY node) FILTER (extension <> '' AND authority <> '') AS vouched,
        first(extension ORDER BY node) FILTER (extension <> '') AS extended
    FROM xml_patient_ids GROUP BY delivery
)
SELECT delivery, file_name, load_ts, is_current, is_first,
    CASE
        WHEN clean(doc) IS NULL THEN 'empty'
        WHEN roots.roots IS DISTINCT FROM 1 OR delivery IN (SELECT delivery FROM malformed) THEN 'malformed'
        WHEN NOT ends_with(roots.name, 'ClinicalDocument') THEN 'wrong_root'
    END AS problem,
    coalesce(vouched, extended, nullif(ids.ids[1].root, ''), md5(doc)) AS patient_id,
    either(roots.v['id/@extension'], either(roots.v['id/@root'], md5(doc))) AS document_id,
    coalesce(ids.ids, []) AS patient_ids_all
FROM xml_deliveries LEFT JOIN roots USING (delivery) LEFT JOIN ids USING (delivery)
