SELECT * FROM followup_flags WHERE notif_ts >= TIMESTAMP '2025-01-01' - INTERVAL 30 DAY ORDER BY notif_ts DESC
