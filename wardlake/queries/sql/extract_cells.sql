-- Every value of every clinical extract record, as written, with its column's name and position.
WITH records AS (
    SELECT 'patients' AS entity, src_filename, src_row_number, to_json(t) AS record FROM patients t
    UNION ALL SELECT 'encounters', src_filename, src_row_number, to_json(t) FROM encounters t
    UNION ALL SELECT 'careplans', src_filename, src_row_number, to_json(t) FROM careplans t
    UNION ALL SELECT 'allergies', src_filename, src_row_number, to_json(t) FROM allergies t
    UNION ALL SELECT 'medications', src_filename, src_row_number, to_json(t) FROM medications t
    UNION ALL SELECT 'conditions', src_filename, src_row_number, to_json(t) FROM conditions t
    UNION ALL SELECT 'immunizations', src_filename, src_row_number, to_json(t) FROM immunizations t
), cells AS (
    SELECT entity, src_filename, src_row_number, copies, unnest(json_keys(record)) AS name,
        generate_subscripts(json_keys(record), 1) AS place, unnest(record ->> '$.*') AS written
    FROM (SELECT *, count(*) AS copies FROM records GROUP BY ALL)
)
SELECT * FROM cells WHERE name NOT IN ('src_filename', 'src_row_number')
