SELECT count(*) AS rows_total, count(*) FILTER (coverage_pct_month < 1) AS rows_lt_1,
    count(*) FILTER (coverage_pct_month = 1) AS rows_eq_1,
    (SELECT count(*) FROM coverage_findings WHERE finding = 'impossible') AS rows_impossible,
    count(*) FILTER (patients_in_month BETWEEN 1 AND 3) AS rows_small_denominator
FROM immunization_coverage
