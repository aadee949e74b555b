WITH reports AS (
    SELECT mpi_id, encounter_id, source_system, admit_ts, greatest(admit_ts, discharge_ts) AS last_ts
    FROM encounter_union WHERE mpi_id IS NOT NULL AND admit_ts IS NOT NULL
), marked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM reports earlier
        WHERE earlier.mpi_id = own.mpi_id AND earlier.admit_ts < own.admit_ts AND earlier.last_ts >= own.admit_ts
    ) AS opens
    FROM reports own
), placed AS (
    SELECT *, max(CASE WHEN opens THEN admit_ts END) OVER (PARTITION BY mpi_id ORDER BY admit_ts) AS start_ts FROM marked
)
SELECT mpi_id, start_ts, max(last_ts) AS end_ts,
    count(*) FILTER (source_system = 'CSV') AS csv_reports,
    count(*) FILTER (source_system = 'HL7') AS hl7_reports,
    count(*) FILTER (source_system = 'CCDA') AS ccda_reports,
    list_sort(list_distinct(list(encounter_id))) AS encounter_ids
FROM placed GROUP BY mpi_id, start_ts
