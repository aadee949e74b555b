SELECT month_start, med_error_events, admissions,
    coalesce(1000 * med_error_events::DOUBLE / nullif(admissions, 0), 0) AS med_errors_per_1000_encounters
FROM monthly_error_rows LEFT JOIN admissions_monthly USING (month_start)
