SELECT s.delivery, s.node AS section, s.last_node,
    (row_number() OVER (PARTITION BY s.delivery ORDER BY s.node))::INT AS section_number,
    coalesce(s.v['title'], '') AS title, coalesce(s.v['code/@code'], '') AS code,
    coalesce(s.v['code/@codeSystem'], '') AS code_system
FROM xml_nodes s
JOIN xml_nodes component ON component.node = s.parent AND component.name = 'component'
JOIN xml_nodes body ON body.node = component.parent AND body.name = 'structuredBody'
JOIN xml_documents d ON d.delivery = s.delivery AND d.problem IS NULL
WHERE s.name = 'section'
