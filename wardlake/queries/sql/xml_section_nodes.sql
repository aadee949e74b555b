-- Every element inside a section, with the section's lower-cased title, and whether it is in its narrative.
WITH narratives AS (
    SELECT parent, min(node) AS node, arg_min(last_node, node) AS last_node
    FROM xml_nodes WHERE name = 'text' GROUP BY parent
)
SELECT n.*, s.section, lower(s.title) AS title,
    coalesce(n.node > t.node AND n.node <= t.last_node, false) AS in_narrative
FROM xml_sections s
JOIN xml_nodes n ON n.delivery = s.delivery AND n.node > s.section AND n.node <= s.last_node
LEFT JOIN narratives t ON t.parent = s.section
