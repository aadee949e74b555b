WITH cells AS (
    SELECT *, clean(written) AS value FROM extract_cells
), records AS (
    SELECT entity, src_filename, src_row_number, copies, list(value ORDER BY place) AS payload,
        bool_or(name IN ('id', 'patient') AND value IS NULL) AS missing_id,
        count(value) FILTER (regexp_matches(name, '^birthdate$|^deathdate$|_raw$') AND csv_wall(value) IS NULL) > 0
            AS unreadable_time,
        count(value) FILTER (regexp_full_match(name, 'lat|lon|income|dispenses|.*(cost|coverage|expenses)')
            AND NOT regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) > 0 AS unreadable_number,
        count(value) FILTER (name = 'patient' AND value NOT IN (SELECT coalesce(clean(id), '') FROM patients)) > 0
            AS unknown_patient,
        count(value) FILTER (name = 'encounter' AND value NOT IN (SELECT coalesce(clean(id), '') FROM encounters)) > 0
            AS unknown_encounter
    FROM cells GROUP BY entity, src_filename, src_row_number, copies
), flagged AS (
    SELECT * EXCLUDE (payload),
        row_number() OVER (PARTITION BY entity, payload ORDER BY src_filename DESC, src_row_number DESC) > 1 AS duplicate
    FROM records
)
SELECT *,
    NOT (missing_id OR unreadable_time OR unreadable_number OR unknown_patient OR unknown_encounter OR duplicate)
        AS accepted
FROM flagged
