WITH votes AS (
    SELECT source_system, patient_id, count(*) AS votes,
        upper(first_name || '|' || last_name || '|' || strftime(birth_date, '%Y-%m-%d') || '|' || gender) AS match_key
    FROM silver_patient_load
    WHERE birth_date IS NOT NULL AND 'Unknown' NOT IN (first_name, last_name, gender)
    GROUP BY ALL
), elected AS (
    SELECT *, sum(votes) OVER (PARTITION BY source_system, patient_id) AS all_votes FROM votes
    QUALIFY row_number() OVER (PARTITION BY source_system, patient_id ORDER BY votes DESC, match_key) = 1
)
SELECT source_system, patient_id, match_key,
    md5(coalesce('DEMOGRAPHIC:' || match_key, 'UNMATCHED:' || source_system || '|' || patient_id)) AS mpi_id,
    if(match_key IS NULL, 1, count(*) OVER (PARTITION BY match_key)) AS linked_ids,
    if(match_key IS NULL, 'UNMATCHED', 'DEMOGRAPHIC') AS match_method,
    (coalesce(half_up(votes, all_votes, 10000), 0)::INT * 0.01)::DECIMAL(5, 2) AS confidence_score
FROM (SELECT DISTINCT source_system, patient_id FROM silver_patient_load WHERE patient_id <> 'Unknown')
LEFT JOIN elected USING (source_system, patient_id)
