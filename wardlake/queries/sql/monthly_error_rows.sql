SELECT date_trunc('month', incident_datetime)::DATE AS month_start, count(*) AS med_error_events
FROM med_errors_linked GROUP BY 1
