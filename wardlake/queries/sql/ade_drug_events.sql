SELECT * FROM ade_events WHERE is_drug_event = 1
