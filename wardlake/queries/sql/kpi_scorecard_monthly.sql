WITH readmissions AS (
    SELECT date_trunc('month', discharge_date)::DATE AS month_start, count(*) AS discharges,
        100 * sum(readmitted_in_30days_flag)::DOUBLE / count(*) AS readmission_pct
    FROM readmission_fact GROUP BY 1
), followups AS (
    SELECT kpi_month AS month_start, 100 * sum(followup_cnt)::DOUBLE / nullif(sum(eligible_cnt), 0) AS followup_pct
    FROM followup_kpi_monthly GROUP BY 1
), immunized AS (
    SELECT date_trunc('month', imm_date)::DATE AS month_start, count(DISTINCT patient_id) AS patients_immunized,
        count(DISTINCT patient_id) FILTER (clinical_group = 'flu') / patients_immunized AS flu_coverage
    FROM immunization_enriched GROUP BY 1
)
SELECT month_start, discharges, readmission_pct, followup_pct, ade_per_100_drug, med_errors_per_1000,
    patients_immunized, flu_coverage
FROM readmissions
FULL JOIN followups USING (month_start)
FULL JOIN (SELECT period_month AS month_start, ade_per_100_drug FROM ade_rate_monthly) USING (month_start)
FULL JOIN med_errors_per_1000_members USING (month_start)
FULL JOIN immunized USING (month_start)
WHERE month_start IS NOT NULL
