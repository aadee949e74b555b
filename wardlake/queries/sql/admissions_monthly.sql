SELECT date_trunc('month', admit_ts)::DATE AS month_start, count(DISTINCT encounter_id) AS admissions,
    count(DISTINCT patient_id) AS members
FROM silver_encounters WHERE admit_ts IS NOT NULL GROUP BY 1
