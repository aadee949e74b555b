SELECT mpi_id, agent_norm, count(*) AS event_count,
    (row_number() OVER (PARTITION BY mpi_id ORDER BY count(*) DESC, agent_norm))::INT AS agent_rank
FROM ade_drug_events GROUP BY mpi_id, agent_norm
QUALIFY agent_rank <= 5
