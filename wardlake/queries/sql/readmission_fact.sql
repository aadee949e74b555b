WITH known AS (
    SELECT row_number() OVER () AS row_id, * FROM encounter_classes WHERE class_norm <> 'UNKNOWN'
), followed AS (
    SELECT d.encounter_id, d.patient_id, d.discharge_ts AS discharge_date, d.class_norm AS origin,
        min(a.admit_ts) AS to_any,
        min(a.admit_ts) FILTER (a.class_norm = 'INPATIENT') AS to_ip,
        min(a.admit_ts) FILTER (a.class_norm = 'OUTPATIENT') AS to_op,
        min(a.admit_ts) FILTER (a.class_norm = 'EMERGENCY') AS to_ed,
        min(a.admit_ts) FILTER (a.class_norm = 'OBSERVATION') AS to_obs
    FROM known d
    LEFT JOIN known a ON a.patient_id = d.patient_id
        AND a.admit_ts > d.discharge_ts AND a.admit_ts <= d.discharge_ts + INTERVAL 30 DAY
    WHERE d.discharge_ts IS NOT NULL
    GROUP BY d.row_id, d.encounter_id, d.patient_id, d.discharge_ts, d.class_norm
)
SELECT encounter_id, patient_id, discharge_date, origin AS origin_class,
    (to_any IS NOT NULL)::INT AS readmitted_in_30days_flag,
    (to_ip IS NOT NULL)::INT AS readmit_30d_to_inpatient,
    (to_op IS NOT NULL)::INT AS readmit_30d_to_outpatient,
    (to_ed IS NOT NULL)::INT AS readmit_30d_to_emergency,
    (to_obs IS NOT NULL)::INT AS readmit_30d_to_observation,
    (origin = 'INPATIENT' AND to_ip IS NOT NULL)::INT AS inpatient_to_inpatient_readmission_flag,
    (origin = 'INPATIENT' AND to_op IS NOT NULL)::INT AS inpatient_to_outpatient_readmission_flag,
    (origin = 'INPATIENT' AND to_ed IS NOT NULL)::INT AS inpatient_to_emergency_readmission_flag,
    (origin = 'INPATIENT' AND to_obs IS NOT NULL)::INT AS inpatient_to_observation_readmission_flag,
    (origin = 'OUTPATIENT' AND to_ip IS NOT NULL)::INT AS outpatient_to_inpatient_readmission_flag,
    (origin = 'OUTPATIENT' AND to_op IS NOT NULL)::INT AS outpatient_to_outpatient_readmission_flag,
    (origin = 'OUTPATIENT' AND to_ed IS NOT NULL)::INT AS outpatient_to_emergency_readmission_flag,
    (origin = 'OUTPATIENT' AND to_obs IS NOT NULL)::INT AS outpatient_to_observation_readmission_flag,
    (origin = 'EMERGENCY' AND to_ip IS NOT NULL)::INT AS emergency_to_inpatient_readmission_flag,
    (origin = 'EMERGENCY' AND to_op IS NOT NULL)::INT AS emergency_to_outpatient_readmission_flag,
    (origin = 'EMERGENCY' AND to_ed IS NOT NULL)::INT AS emergency_to_emergency_readmission_flag,
    (origin = 'EMERGENCY' AND to_obs IS NOT NULL)::INT AS emergency_to_observation_readmission_flag,
    (origin = 'OBSERVATION' AND to_ip IS NOT NULL)::INT AS observation_to_inpatient_readmission_flag,
    (origin = 'OBSERVATION' AND to_op IS NOT NULL)::INT AS observation_to_outpatient_readmission_flag,
    (origin = 'OBSERVATION' AND to_ed IS NOT NULL)::INT AS observation_to_emergency_readmission_flag,
    (origin = 'OBSERVATION' AND to_obs IS NOT NULL)::INT AS observation_to_observation_readmission_flag,
    to_any AS next_admit_ts_any, to_ip AS next_admit_ts_to_inpatient, to_op AS next_admit_ts_to_outpatient,
    to_ed AS next_admit_ts_to_emergency, to_obs AS next_admit_ts_to_observation
FROM followed
