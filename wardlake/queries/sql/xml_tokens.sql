-- Each document cut into tags and texts. A token's node number orders it within and across documents.
WITH cut AS (
    SELECT delivery, regexp_extract_all(doc,
        '(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|</[\w:.-]+\s*>'
        || '|<[\w:.-]+(\s+[\w:.-]+\s*=\s*("[^"<]*"|''[^''<]*''))*\s*/?>|[^<]+|<') AS tokens
    FROM xml_deliveries
), tokens AS (
    SELECT delivery, delivery * 100000000 + generate_subscripts(tokens, 1) AS node, unnest(tokens) AS token FROM cut
), kinds AS (
    SELECT *, CASE
        WHEN token = '<' THEN 'stray'
        WHEN token LIKE '<![%' THEN 'cdata'
        WHEN token LIKE '<!%' OR token LIKE '<?%' THEN 'remark'
        WHEN token LIKE '</%' THEN 'close'
        WHEN token LIKE '<%/>' THEN 'empty'
        WHEN token LIKE '<%' THEN 'open'
        ELSE 'text' END AS kind
    FROM tokens
)
SELECT *, regexp_extract(token, '^</?([\w:.-]+)', 1) AS tag,
    CASE kind WHEN 'text' THEN decoded(token) WHEN 'cdata' THEN token[10:-4] ELSE '' END AS content,
    sum((kind = 'open')::INT - (kind = 'close')::INT) OVER (PARTITION BY delivery ORDER BY node)
        + (kind <> 'open')::INT AS depth
FROM kinds
