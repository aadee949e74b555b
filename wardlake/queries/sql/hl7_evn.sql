SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 1) AS event_type_code,
    field(line, 2) AS recorded_dt_raw, hl7_instant(recorded_dt_raw) AS recorded_dt_tz,
    field(line, 3) AS planned_dt_raw, hl7_instant(planned_dt_raw) AS planned_dt_tz,
    field(line, 4) AS event_reason_code, field(line, 5) AS operator_id_raw,
    field(line, 6) AS event_occurred_raw, hl7_instant(event_occurred_raw) AS event_occurred_tz,
    field(line, 7) AS event_facility
FROM tied_lines
WHERE segment_type = 'EVN'
