SELECT (SELECT count(*) FROM med_errors) AS error_rows,
    (SELECT count(DISTINCT error_id) FROM med_errors) AS distinct_error_ids,
    (SELECT min(incident_datetime) FROM med_errors WHERE in_horizon) AS min_dt,
    (SELECT max(incident_datetime) FROM med_errors WHERE in_horizon) AS max_dt,
    count(*) AS linked_rows, count(*) - count(encounter_key) AS enc_null, count(encounter_key) AS enc_present,
    count(*) FILTER (severity = 'UNKNOWN') AS sev_unknown, count(*) FILTER (reaction = 'UNKNOWN') AS reaction_unknown,
    count(*) FILTER (ordering_provider_id = 'UNKNOWN') AS provider_unknown,
    (SELECT coalesce(list(m ORDER BY month_start DESC), [])[:12]
        FROM monthly_error_rows m WHERE month_start IS NOT NULL)
        AS latest_months
FROM med_errors_linked
