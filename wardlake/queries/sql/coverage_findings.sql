SELECT *, CASE
        WHEN patients_vaccinated_in_month > patients_in_month
            OR patients_vaccinated_ever_to_date > patients_ever_to_date THEN 'impossible'
        WHEN patients_in_month BETWEEN 1 AND 3 THEN 'small_denominator'
    END AS finding
FROM immunization_coverage
WHERE finding IS NOT NULL
