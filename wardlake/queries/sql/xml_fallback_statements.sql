-- The statements of the domains that take a section's entries, else its table, else its list.
WITH fed AS (
    SELECT section, 'allergies' AS record_type, ['act', 'observation'] AS kinds FROM xml_sections
    WHERE contains(lower(title), 'allerg') OR trimmed(code) IN ('48765-2', '29299-5')
    UNION ALL
    SELECT section, 'plan_of_care', ['act', 'observation'] FROM xml_sections
    WHERE regexp_matches(lower(title), 'plan of care|care plan|^plan$')
    UNION ALL
    SELECT section, 'social_history', ['observation'] FROM xml_sections WHERE contains(lower(title), 'social')
    UNION ALL
    SELECT section, 'plan_of_treatment', ['act', 'procedure', 'observation'] FROM xml_sections
    WHERE regexp_matches(lower(title), 'plan of care|care plan|^plan$|plan of treatment') OR trimmed(code) = '18776-5'
        OR section IN (
            SELECT parent FROM xml_nodes WHERE name = 'templateId' AND v['@root'] = '2.16.840.1.113883.10.20.22.2.10')
), entries AS (
    SELECT fed.*, entry.node AS holder FROM fed JOIN xml_nodes entry ON entry.parent = section AND entry.name = 'entry'
), holders AS (
    SELECT * FROM entries
    UNION ALL
    SELECT section, record_type, kinds, component.node
    FROM entries
    JOIN (SELECT parent, min(node) AS node FROM xml_nodes WHERE name = 'organizer' GROUP BY parent) organizer
        ON organizer.parent = holder
    JOIN xml_nodes component ON component.parent = organizer.node AND component.name = 'component'
    WHERE record_type = 'plan_of_treatment' AND NOT EXISTS (
        SELECT 1 FROM xml_nodes own WHERE own.parent = holder AND own.name IN ('act', 'procedure', 'observation'))
), stated AS (
    SELECT section, record_type, n.*
    FROM holders JOIN xml_nodes n ON n.parent = holder
    WHERE list_contains(kinds, n.name)
    QUALIFY row_number() OVER (PARTITION BY record_type, holder ORDER BY list_position(kinds, n.name), n.node) = 1
), substances AS (
    SELECT s.node, entity.v
    FROM stated s
    JOIN xml_nodes who ON who.delivery = s.delivery AND who.node > s.node AND who.node <= s.last_node
    JOIN xml_nodes role ON role.parent = who.node AND role.name = 'participantRole'
    JOIN xml_nodes entity ON entity.parent = role.node AND entity.name = 'playingEntity'
    WHERE record_type = 'allergies' AND who.name = 'participant'
    QUALIFY row_number() OVER (PARTITION BY s.node ORDER BY entity.node) = 1
), offered AS (
    SELECT section, record_type, 1 AS choice,
        if(s.v['effectiveTime/low'] IS NULL, s.v['effectiveTime/@value'], s.v['effectiveTime/low/@value']) AS start_raw,
        s.v['effectiveTime/high/@value'] AS stop_raw,
        either(e.v['code/@displayName'], either(e.v['code/originalText'], e.v['name'])) AS description,
        '' AS code_system, e.v['code/@code'] AS code, '' AS value, '' AS unit
    FROM stated s LEFT JOIN substances e USING (node) WHERE record_type = 'allergies'
    UNION ALL
    SELECT section, record_type, 1, either(v['effectiveTime/@value'], v['effectiveTime/low/@value']),
        v['effectiveTime/high/@value'], either(v['code/@displayName'], v['code/originalText']), '', v['code/@code'],
        either(v['value/@displayName'], either(v['value/@code'], v['value'])), v['value/@unit']
    FROM stated WHERE record_type <> 'allergies'
    UNION ALL
    SELECT section, record_type, 2, start_raw, stop_raw,
        CASE record_type
            WHEN 'allergies' THEN coalesce(c['description'], c['substance'], c['allergen'])
            WHEN 'plan_of_care' THEN coalesce(c['description'], c['plan'], c['care plan'], c['activity'])
            ELSE coalesce(c['description'], c['item'], c['topic'])
        END,
        code_system, code, coalesce(c['value'], c['result'], c['answer']), c['unit']
    FROM fed JOIN xml_table_rows USING (section) WHERE len(headers) > 0 AND record_type <> 'plan_of_treatment'
    UNION ALL
    SELECT section, record_type, 2,
        coalesce(c['start'], c['start date'], c['start time'], c['date/time'], c['date'], c['time']), stop_raw,
        either(
            concat_ws('; ', nullif(coalesce(c['goal'], c['care goal']), ''),
                nullif(coalesce(c['instructions'], c['plan'], c['care plan'], c['activity'], c['intervention']), '')),
            c['description']),
        '', '', '', ''
    FROM fed JOIN xml_table_rows USING (section) WHERE len(headers) > 0 AND record_type = 'plan_of_treatment'
    UNION ALL
    SELECT section, record_type, 3, '', '', text, '', '', '', ''
    FROM fed JOIN xml_section_nodes USING (section) WHERE name = 'item' AND in_narrative AND record_type <> 'allergies'
)
SELECT section, record_type, coalesce(start_raw, '') AS start_raw, coalesce(stop_raw, '') AS stop_raw,
    coalesce(description, '') AS description, code_system, coalesce(code, '') AS code,
    CASE WHEN record_type = 'social_history' THEN coalesce(value, '') END AS value,
    CASE WHEN record_type = 'social_history' THEN coalesce(unit, '') END AS unit
FROM offered
QUALIFY choice = min(choice) OVER (PARTITION BY section, record_type)
