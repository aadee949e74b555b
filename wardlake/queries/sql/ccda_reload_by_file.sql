SELECT file_name, record_type, count(*) FILTER (is_first) AS rows_before, count(*) FILTER (is_current) AS rows_after,
    bool_or(is_first <> is_current) AS reloaded
FROM xml_statements
WHERE (is_first OR is_current) AND record_type <> 'plan_of_treatment'
GROUP BY file_name, record_type
