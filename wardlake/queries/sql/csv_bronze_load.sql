WITH widths(entity, width) AS (
    VALUES ('allergies', 15), ('careplans', 9), ('claims', 31), ('claims_transactions', 33), ('conditions', 6),
        ('devices', 7), ('encounters', 15), ('imaging_studies', 13), ('immunizations', 6), ('medications', 13),
        ('observations', 9), ('organizations', 11), ('patients', 27), ('payer_transitions', 8), ('payers', 22),
        ('procedures', 9), ('providers', 13), ('supplies', 6)
), split AS (
    SELECT DISTINCT src_filename, src_row_number, entity, width,
        regexp_extract_all(',' || raw_line, ',(?:"((?:[^"]|"")*)"?)?([^,]*)', 1) AS quoted,
        regexp_extract_all(',' || raw_line, ',(?:"((?:[^"]|"")*)"?)?([^,]*)', 2) AS bare
    FROM csv_lines JOIN widths ON regexp_extract(src_filename, '[^/]*$') = entity || '.csv'
    WHERE src_row_number > 1 AND clean(raw_line) IS NOT NULL
)
SELECT src_filename, src_row_number, entity,
    [clean(concat(replace(quoted[i], '""', '"'), bare[i])) FOR i IN range(1, width + 1)] AS field_values
FROM split
