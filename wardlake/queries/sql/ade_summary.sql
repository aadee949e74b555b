SELECT h.*, r.*, a.agent_norm AS top_agent, a.event_count AS top_agent_event_count
FROM ade_patient_history h
LEFT JOIN ade_rate_monthly r ON r.period_month = date_trunc('month', h.last_ade_date)
LEFT JOIN ade_patient_top_agents a ON a.mpi_id = h.mpi_id
