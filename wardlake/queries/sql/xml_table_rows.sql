-- The body rows of each section's first table. "c" maps each header to the leftmost cell under it.
WITH tables AS (
    SELECT section, min(node) AS node FROM xml_section_nodes WHERE name = 'table' AND in_narrative GROUP BY section
), trs AS (
    SELECT tr.parent, tr.node,
        coalesce(list(cell.text ORDER BY cell.node) FILTER (cell.name = 'td'), []) AS tds,
        coalesce(list(cell.text ORDER BY cell.node) FILTER (cell.name = 'th'), []) AS ths
    FROM xml_nodes tr LEFT JOIN xml_nodes cell ON cell.parent = tr.node
    WHERE tr.name = 'tr' GROUP BY tr.parent, tr.node
), first_trs AS (
    SELECT * FROM trs QUALIFY node = min(node) OVER (PARTITION BY parent)
), parts AS (
    SELECT t.section, t.node,
        (SELECT min(node) FROM xml_nodes WHERE parent = t.node AND name = 'thead') AS thead,
        (SELECT min(node) FROM xml_nodes WHERE parent = t.node AND name = 'tbody') AS tbody
    FROM tables t
), layouts AS (
    SELECT section, coalesce(tbody, parts.node) AS holder,
        CASE WHEN tbody IS NULL AND coalesce(len(head.ths), 0) = 0 THEN top.node END AS header_row,
        [lower(h) FOR h IN if(header_row IS NULL, coalesce(head.ths, []), top.tds)] AS headers
    FROM parts
    LEFT JOIN first_trs head ON head.parent = thead
    LEFT JOIN first_trs top ON top.parent = parts.node
), filled AS (
    SELECT section, (row_number() OVER (PARTITION BY section ORDER BY node))::INT AS table_row, headers, tds AS cells,
        map_from_entries([(h, coalesce(tds[list_position(headers, h)], '')) FOR h IN list_distinct(headers)]) AS c
    FROM layouts JOIN trs ON trs.parent = holder
    WHERE node IS DISTINCT FROM header_row AND list_max(tds) <> ''
), coded AS (
    SELECT *, coalesce(c['code'], c['code / system'], c['code system'], '') AS code_cell,
        regexp_split_to_array(code_cell, '\s+') AS words, len(words) > 1 AND code_cell LIKE 'http%' AS has_system
    FROM filled
)
SELECT section, table_row, headers, cells, c,
    coalesce(c['start'], c['start date'], c['start time'], '') AS start_raw,
    coalesce(c['stop'], c['stop date'], c['stop time'], c['end'], '') AS stop_raw,
    if(has_system, words[1], '') AS code_system, if(has_system, words[-1], code_cell) AS code
FROM coded
