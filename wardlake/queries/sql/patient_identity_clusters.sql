WITH RECURSIVE together AS (
    SELECT [split_part(id, '^', 1) FOR id IN string_split(field(line, 3), '~')
        IF split_part(id, '^', 5) IN ('MR', 'PI', 'RI')] AS ids
    FROM hl7_lines WHERE field(line, 0) = 'PID'
    UNION SELECT [id.extension FOR id IN patient_ids_all] FROM xml_documents WHERE is_current AND problem IS NULL
    UNION SELECT [id] FROM patients
    UNION SELECT [hl7_patient_id, csv_patient_id, ccda_patient_id] FROM patient_xref
), links AS (
    SELECT DISTINCT clean(a.id) AS one, clean(b.id) AS other
    FROM together, unnest(ids) a(id), unnest(ids) b(id)
    WHERE one IS NOT NULL AND other IS NOT NULL
), reach AS (
    SELECT one, other FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS patient_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY one
