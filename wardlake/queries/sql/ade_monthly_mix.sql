SELECT date_trunc('month', event_dt)::DATE AS period_month, 'source' AS split_by, source_system AS split_value,
    count(*) AS event_count
FROM ade_events GROUP BY ALL
UNION ALL
SELECT date_trunc('month', event_dt)::DATE, 'severity', severity_bkt, count(*) FROM ade_events GROUP BY ALL
