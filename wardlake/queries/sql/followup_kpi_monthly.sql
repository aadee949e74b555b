SELECT date_trunc('month', notif_ts)::DATE AS kpi_month, provider_id, facility_id, payer_id,
    count(*) AS disch_notif_cnt, count(*) FILTER (readmit_flag = 0) AS eligible_cnt,
    count(*) FILTER (readmit_flag = 0 AND followup_flag = 1) AS followup_cnt,
    100 * followup_cnt::DOUBLE / nullif(eligible_cnt, 0) AS followup_pct
FROM followup_flags LEFT JOIN last_visit_reports USING (mpi_id, encounter_id)
GROUP BY 1, 2, 3, 4
