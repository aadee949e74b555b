SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 1) AS order_control, field(line, 2) AS placer_order_number, field(line, 3) AS filler_order_number,
    field(line, 5) AS order_status,
    field(line, 9) AS transaction_dt_raw, hl7_instant(transaction_dt_raw) AS transaction_dt_tz,
    part(line, 12, 1) AS ordering_provider_id, part(line, 12, 2) AS ordering_provider_last,
    part(line, 12, 3) AS ordering_provider_first
FROM tied_lines
WHERE segment_type = 'ORC'
