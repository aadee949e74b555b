-- The statements of the domains that never fall back to the narrative.
WITH materials AS (
    SELECT DISTINCT given.node AS given, leaf.node, leaf.name
    FROM xml_nodes given
    JOIN xml_nodes a ON a.delivery = given.delivery AND a.node > given.node AND a.node <= given.last_node
    JOIN xml_nodes b ON b.delivery = a.delivery AND b.node > a.node AND b.node <= a.last_node
    JOIN xml_nodes c ON c.delivery = b.delivery AND c.node > b.node AND c.node <= b.last_node
    JOIN xml_nodes leaf ON leaf.delivery = c.delivery AND leaf.node > c.node AND leaf.node <= c.last_node
    WHERE given.name = 'substanceAdministration' AND a.name = 'consumable' AND b.name = 'manufacturedProduct'
        AND c.name = 'manufacturedMaterial' AND leaf.name IN ('code', 'name')
    UNION ALL
    SELECT given.node, leaf.node, leaf.name
    FROM xml_nodes given
    JOIN xml_nodes leaf ON leaf.delivery = given.delivery AND leaf.node > given.node AND leaf.node <= given.last_node
    WHERE given.name = 'substanceAdministration' AND leaf.name IN ('low', 'high')
), firsts AS (
    SELECT given, n.* FROM (SELECT given, min(node) AS node FROM materials GROUP BY given, name)
    JOIN xml_nodes n USING (node)
), prescribed AS (
    SELECT entry.section, min(given.node) AS given
    FROM xml_section_nodes entry
    JOIN xml_nodes given
        ON given.delivery = entry.delivery AND given.node > entry.node AND given.node <= entry.last_node
    WHERE entry.name = 'entry' AND entry.title LIKE 'medication%' AND given.name = 'substanceAdministration'
    GROUP BY entry.section, entry.node
)
SELECT section, 'medications' AS record_type,
    coalesce(low.v['@value'], '') AS start_raw, coalesce(high.v['@value'], '') AS stop_raw,
    if(drug.node IS NULL, coalesce(named.text, ''), either(drug.v['@displayName'], drug.v['originalText']))
        AS description,
    either(drug.v['@codeSystemName'], drug.v['@codeSystem']) AS code_system, coalesce(drug.v['@code'], '') AS code,
    NULL::VARCHAR AS value, NULL::VARCHAR AS unit
FROM prescribed p
LEFT JOIN firsts low ON low.given = p.given AND low.name = 'low'
LEFT JOIN firsts high ON high.given = p.given AND high.name = 'high'
LEFT JOIN firsts drug ON drug.given = p.given AND drug.name = 'code'
LEFT JOIN firsts named ON named.given = p.given AND named.name = 'name'
UNION ALL
SELECT section, 'immunizations', either(n.v['effectiveTime/@value'], n.v['effectiveTime/low/@value']), NULL,
    coalesce(drug.v['@displayName'], ''), coalesce(drug.v['@codeSystemName'], ''), coalesce(drug.v['@code'], ''),
    NULL, NULL
FROM xml_section_nodes n LEFT JOIN firsts drug ON drug.given = n.node AND drug.name = 'code'
WHERE n.name = 'substanceAdministration' AND contains(title, 'immunization')
UNION ALL
SELECT section, record_type, either(v['effectiveTime/@value'], v['effectiveTime/low/@value']), NULL,
    coalesce(v['code/@displayName'], ''), 'LOINC', coalesce(v['code/@code'], ''),
    coalesce(v['value/@value'], ''), coalesce(v['value/@unit'], '')
FROM xml_section_nodes
JOIN (VALUES ('results', 'result'), ('vitals', 'vital'), ('functional_status', 'functional')) k(record_type, word)
    ON contains(title, word)
WHERE name = 'observation'
UNION ALL
SELECT section, 'problems', coalesce(v['effectiveTime/low/@value'], ''), coalesce(v['effectiveTime/high/@value'], ''),
    coalesce(v['value/@displayName'], ''), coalesce(v['value/@codeSystemName'], ''), coalesce(v['value/@code'], ''),
    NULL, NULL
FROM xml_section_nodes WHERE name = 'observation' AND contains(title, 'problem')
UNION ALL
SELECT section, 'procedures', either(v['effectiveTime/@value'], v['effectiveTime/low/@value']),
    coalesce(v['effectiveTime/high/@value'], ''), either(v['code/@displayName'], v['code/originalText']),
    coalesce(v['code/@codeSystemName'], ''), coalesce(v['code/@code'], ''), NULL, NULL
FROM xml_section_nodes WHERE name = 'procedure' AND (contains(title, 'procedure') OR contains(title, 'surger'))
UNION ALL
SELECT section, 'encounters', coalesce(v['effectiveTime/low/@value'], ''), coalesce(v['effectiveTime/high/@value'], ''),
    coalesce(v['code/@displayName'], ''), coalesce(v['code/@codeSystemName'], ''), coalesce(v['code/@code'], ''),
    NULL, NULL
FROM xml_section_nodes WHERE name = 'encounter' AND contains(title, 'encounter')
