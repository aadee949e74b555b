WITH doses AS (
    SELECT *, date_trunc('month', imm_date) AS given_in FROM immunization_enriched
), cells AS (
    SELECT DISTINCT given_in, clinical_group, gender, city, state, organization_id, provider_id FROM doses
), counted AS (
    SELECT c.*,
        count(*) FILTER (d.given_in = c.given_in AND d.clinical_group = c.clinical_group) AS events_count,
        count(DISTINCT patient_id) FILTER (d.given_in = c.given_in AND d.clinical_group = c.clinical_group) AS covered,
        count(DISTINCT patient_id) FILTER (d.given_in = c.given_in) AS seen,
        count(DISTINCT patient_id) FILTER (d.clinical_group = c.clinical_group) AS ever_covered,
        count(DISTINCT patient_id) AS ever_seen
    FROM cells c JOIN doses d USING (gender, city, state, organization_id, provider_id)
    WHERE d.given_in <= c.given_in
    GROUP BY ALL
)
SELECT year(given_in)::INT AS year, month(given_in)::INT AS month, clinical_group, gender, city, state,
    organization_id, provider_id, events_count, covered AS patients_vaccinated_in_month, seen AS patients_in_month,
    (half_up(covered, seen, 1000000)::INT * 0.000001)::DECIMAL(7, 6) AS coverage_pct_month,
    ever_covered AS patients_vaccinated_ever_to_date, ever_seen AS patients_ever_to_date,
    (half_up(ever_covered, ever_seen, 1000000)::INT * 0.000001)::DECIMAL(7, 6) AS coverage_pct_ever
FROM counted
