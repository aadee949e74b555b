-- One row per element. Its descendants lie after its node and up to its last_node. The map "v" holds the values
-- at all paths of first children, up to three steps long: v['code/@code'], v['code/originalText'], v['@value'].
WITH texts AS (
    SELECT delivery, string_agg(content, '' ORDER BY node) AS all_text FROM xml_tokens GROUP BY delivery
), elements AS (
    SELECT t.delivery, t.node, parent.node AS parent, regexp_extract(t.tag, '[^:]*$') AS name, t.token,
        if(t.kind = 'open', t.partner.node, t.node) AS last_node,
        if(t.kind = 'open', trimmed(all_text[t.text_before + 1:t.partner.text_before]), '') AS text
    FROM xml_tags t
    JOIN texts USING (delivery)
    ASOF LEFT JOIN (SELECT delivery, depth + 1 AS depth, node FROM xml_tags WHERE kind = 'open') parent
        ON t.delivery = parent.delivery AND t.depth = parent.depth AND t.node > parent.node
    WHERE t.kind <> 'close'
), steps AS (
    SELECT parent, name, min(node) AS child FROM elements GROUP BY ALL
), paths AS (
    SELECT parent AS node, name AS path, child FROM steps
    UNION ALL
    SELECT a.parent, a.name || '/' || b.name, b.child FROM steps a JOIN steps b ON b.parent = a.child
    UNION ALL
    SELECT a.parent, a.name || '/' || b.name || '/' || c.name, c.child
    FROM steps a JOIN steps b ON b.parent = a.child JOIN steps c ON c.parent = b.child
), written AS (
    SELECT node, unnest(regexp_extract_all(token, '[\w:.-]+\s*=\s*("[^"]*"|''[^'']*'')')) AS pair FROM elements
), attributes AS (
    SELECT node, '@' || regexp_extract(pair, '^[\w:.-]+') AS path,
        decoded(regexp_replace(regexp_extract(pair, '(?s)["''](.*).$', 1), '[\t\r\n]', ' ', 'g')) AS value
    FROM written
), reachable AS (
    SELECT node, path, value FROM attributes
    UNION ALL
    SELECT p.node, p.path, e.text FROM paths p JOIN elements e ON e.node = p.child
    UNION ALL
    SELECT p.node, p.path || '/' || a.path, a.value FROM paths p JOIN attributes a ON a.node = p.child
)
SELECT delivery, node, parent, name, last_node, text, v
FROM elements LEFT JOIN (SELECT node, map(list(path), list(value)) AS v FROM reachable GROUP BY node) USING (node)
