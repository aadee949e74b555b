WITH days AS (
    SELECT unnest(generate_series(min(imm_date), max(imm_date), INTERVAL 1 DAY))::DATE AS d FROM immunization_union
)
SELECT d AS calendar_date, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
    strftime(d, '%b') AS month_name, day(d)::INT AS day, strftime(d, '%a') AS day_name
FROM days
