SELECT mpi_id, encounter_id, provider_id, facility_id, payer_id
FROM encounter_union
QUALIFY row_number() OVER (
    PARTITION BY mpi_id, encounter_id ORDER BY discharge_ts DESC NULLS LAST, provider_id, facility_id, payer_id) = 1
