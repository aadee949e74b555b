WITH flags AS (
    SELECT n.*, NOT EXISTS (
        SELECT 1 FROM readmit_pairs p
        WHERE p.mpi_id = n.mpi_id AND p.prior_enc_id = n.encounter_id
            AND date_diff('hour', p.discharge_ts, p.admit_ts) <= 48) AS eligible
    FROM followup_first_contacts n
)
SELECT date_trunc('month', notif_ts)::DATE AS kpi_month, provider_id, facility_id, payer_id,
    count(*) AS disch_notif_cnt, count(*) FILTER (eligible) AS eligible_cnt,
    count(*) FILTER (eligible AND hours_to_contact <= 48) AS followup_cnt,
    100 * followup_cnt::DOUBLE / nullif(eligible_cnt, 0) AS followup_pct
FROM flags LEFT JOIN last_visit_reports USING (mpi_id, encounter_id)
GROUP BY 1, 2, 3, 4
