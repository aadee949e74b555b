WITH RECURSIVE stays AS (
    SELECT row_number() OVER (ORDER BY patient_id, admit_ts, discharge_ts) AS stay, *
    FROM (
        SELECT DISTINCT patient_id, admit_ts, discharge_ts FROM encounter_classes
        WHERE patient_id IS NOT NULL AND class_norm <> 'UNKNOWN' AND discharge_ts >= admit_ts)
), successors AS (
    SELECT s.stay, min(n.stay) AS successor
    FROM stays s JOIN stays n ON n.patient_id = s.patient_id
        AND n.admit_ts > s.discharge_ts AND n.admit_ts <= s.discharge_ts + INTERVAL 30 DAY
    GROUP BY s.stay
), walk AS (
    SELECT stay, stay AS reached, 0::BIGINT AS steps FROM stays
    UNION ALL
    SELECT walk.stay, successor, steps + 1 FROM walk JOIN successors ON successors.stay = reached
)
SELECT s.patient_id, s.admit_ts, s.discharge_ts, max(steps) AS readmissions,
    arg_max(e.discharge_ts, steps) AS chain_end_ts
FROM walk JOIN stays s USING (stay) JOIN stays e ON e.stay = reached
GROUP BY ALL
