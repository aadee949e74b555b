-- Every HL7 line with its message and that message's patient.
WITH typed AS (
    SELECT *, CASE WHEN line NOT IN ('', 'NULL') THEN field(line, 0) END AS segment_type FROM hl7_lines
), tied AS (
    SELECT typed.*, field(header.line, 9) AS message_id
    FROM typed
    ASOF LEFT JOIN (SELECT * FROM typed WHERE segment_type = 'MSH') header
        ON typed.filename = header.filename AND typed.file_row_number >= header.file_row_number
), id_lists AS (
    SELECT filename, message_id, arg_min(field(line, 3), file_row_number) AS first_id_list
    FROM tied WHERE segment_type = 'PID' GROUP BY ALL
), listed AS (
    SELECT *, unnest(string_split(first_id_list, '~')) AS id,
        generate_subscripts(string_split(first_id_list, '~'), 1) AS place
    FROM id_lists
), best AS (
    SELECT filename, message_id, first_id_list, split_part(id, '^', 1) AS patient_id,
        split_part(id, '^', 5) AS patient_id_type, split_part(id, '^', 4) AS patient_id_auth,
        split_part(id, '^', 6) AS patient_id_facility
    FROM listed
    QUALIFY row_number() OVER (
        PARTITION BY filename, message_id
        ORDER BY patient_id_type IN ('MR', 'PI', 'RI') DESC, patient_id_auth DESC, place) = 1
)
SELECT * FROM tied LEFT JOIN best USING (filename, message_id)
