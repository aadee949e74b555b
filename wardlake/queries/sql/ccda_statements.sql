SELECT * EXCLUDE (delivery, is_current, is_first)
FROM xml_statements
WHERE is_current AND record_type <> 'plan_of_treatment'
