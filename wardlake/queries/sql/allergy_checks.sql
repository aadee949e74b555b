SELECT source_system, count(*) AS null_event_dt FROM silver_allergy WHERE event_dt IS NULL GROUP BY source_system
