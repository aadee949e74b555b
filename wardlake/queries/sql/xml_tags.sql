-- Each tag with the next one at its depth, which for an opening tag must be its closing tag.
WITH placed AS (
    SELECT *, (sum(length(content)) OVER (PARTITION BY delivery ORDER BY node))::BIGINT AS text_before FROM xml_tokens
)
SELECT delivery, node, token, kind, tag, depth, text_before,
    lead({'node': node, 'kind': kind, 'tag': tag, 'text_before': text_before})
        OVER (PARTITION BY delivery, depth ORDER BY node) AS partner
FROM placed
WHERE kind IN ('open', 'empty', 'close')
