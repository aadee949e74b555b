SELECT date_trunc('month', discharge_date)::DATE AS discharge_month, origin_class,
    coalesce(gender_norm, 'UNKNOWN') AS gender_norm, count(*) AS discharges,
    sum(readmitted_in_30days_flag)::BIGINT AS readmitted,
    sum(readmit_30d_to_inpatient)::BIGINT AS to_inpatient, sum(readmit_30d_to_outpatient)::BIGINT AS to_outpatient,
    sum(readmit_30d_to_emergency)::BIGINT AS to_emergency, sum(readmit_30d_to_observation)::BIGINT AS to_observation,
    100 * sum(readmitted_in_30days_flag)::DOUBLE / count(*) AS readmission_pct
FROM readmission_fact LEFT JOIN readmission_patient_dim USING (patient_id)
GROUP BY 1, 2, 3
