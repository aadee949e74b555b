SELECT mpi_id, min(event_dt)::DATE AS first_ade_date, max(event_dt)::DATE AS last_ade_date,
    count(*) AS total_ade_events, count(*) FILTER (severity_bkt = 'SEVERE') AS total_severe_ade,
    count(*) FILTER (severity_bkt = 'MODERATE') AS total_moderate_ade,
    count(*) FILTER (severity_bkt = 'MILD') AS total_mild_ade, count(DISTINCT agent_norm) AS distinct_agents,
    (DATE '2025-01-01' - max(event_dt)::DATE)::INT AS days_since_last_ade
FROM ade_drug_events GROUP BY mpi_id
