SELECT mpi_id, date_trunc('month', event_dt)::DATE AS period_month,
    count(*) FILTER (is_drug_event = 1) AS ade_events_drug, count(*) AS ade_events_all,
    count(*) FILTER (severity_bkt = 'SEVERE') AS severe_events,
    count(*) FILTER (severity_bkt = 'MODERATE') AS moderate_events,
    count(*) FILTER (severity_bkt = 'MILD') AS mild_events
FROM ade_events GROUP BY 1, 2
