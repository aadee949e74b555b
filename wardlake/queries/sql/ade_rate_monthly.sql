WITH agents AS (
    SELECT date_trunc('month', event_dt)::DATE AS period_month,
        count(DISTINCT agent_norm) FILTER (is_drug_event = 1) AS ade_events_drug,
        count(DISTINCT agent_norm) AS ade_events_all
    FROM ade_events GROUP BY 1
), observed AS (
    SELECT date_trunc('month', event_dt)::DATE AS period_month, count(DISTINCT mpi_id) AS members_obs
    FROM silver_allergy GROUP BY 1
)
SELECT period_month, ade_events_drug, ade_events_all, members_obs,
    (half_up(ade_events_drug, members_obs, 10000)::BIGINT * 0.01)::DECIMAL(18, 2) AS ade_per_100_drug,
    (half_up(ade_events_all, members_obs, 10000)::BIGINT * 0.01)::DECIMAL(18, 2) AS ade_per_100_all
FROM agents JOIN observed USING (period_month)
