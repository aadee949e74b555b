SELECT n.mpi_id, n.encounter_id, n.notif_ts, c.contact_ts AS first_contact_ts, c.contact_type AS first_contact_type,
    date_diff('hour', n.notif_ts, c.contact_ts) AS hours_to_contact
FROM discharge_notifications n
LEFT JOIN post_discharge_contacts c ON c.mpi_id = n.mpi_id AND c.contact_ts >= n.notif_ts
QUALIFY row_number() OVER (PARTITION BY n.mpi_id, n.encounter_id, n.notif_ts ORDER BY c.contact_ts, c.contact_type) = 1
