SELECT agent_norm AS drug_name, count(*) AS number_of_events
FROM ade_drug_events GROUP BY agent_norm
ORDER BY number_of_events DESC, drug_name
LIMIT 100
