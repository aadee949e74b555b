SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 1) AS set_id, field(line, 2) AS patient_class, part(line, 3, 1) AS loc_point_of_care,
    nullif(regexp_replace(part(line, 3, 2), '^[-\s]+', ''), '') AS loc_room,
    CASE WHEN regexp_full_match(loc_room, '\d{1,18}') THEN loc_room::BIGINT END AS loc_room_numeric,
    part(line, 3, 4) AS loc_facility, part(line, 3, 7) AS loc_building, part(line, 3, 8) AS loc_floor,
    part(line, 3, 9) AS loc_description, field(line, 4) AS admission_type, field(line, 5) AS preadmit_number,
    part(line, 6, 1) AS prior_point_of_care, part(line, 6, 2) AS prior_room, part(line, 6, 4) AS prior_facility,
    part(line, 7, 1) AS attending_id,
    part(line, 7, 2) AS attending_last_name, part(line, 7, 3) AS attending_first_name,
    part(line, 8, 1) AS referring_id,
    part(line, 8, 2) AS referring_last_name, part(line, 8, 3) AS referring_first_name,
    part(line, 9, 1) AS consulting_id,
    part(line, 9, 2) AS consulting_last_name, part(line, 9, 3) AS consulting_first_name,
    part(line, 17, 1) AS admitting_id,
    part(line, 17, 2) AS admitting_last_name, part(line, 17, 3) AS admitting_first_name,
    part(line, 10, 1) AS hospital_service_code,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trimmed(part(line, 10, 2)), ' ')], ' ')
        AS hospital_service_desc,
    field(line, 16) AS vip_indicator, field(line, 18) AS patient_type,
    part(line, 19, 1) AS visit_number, part(line, 19, 4) AS visit_assigning_authority,
    field(line, 44) AS admit_dt_raw, hl7_instant(admit_dt_raw) AS admit_dt_tz,
    field(line, 45) AS discharge_dt_raw, hl7_instant(discharge_dt_raw) AS discharge_dt_tz
FROM tied_lines
WHERE segment_type = 'PV1'
