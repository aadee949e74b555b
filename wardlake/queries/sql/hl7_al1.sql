SELECT filename, file_row_number, message_id, patient_id, patient_id_type, patient_id_auth, patient_id_facility,
    field(line, 1) AS set_id, part(line, 2, 1) AS allergy_type_code, part(line, 2, 2) AS allergy_type_desc,
    part(line, 3, 1) AS allergen_code, part(line, 3, 2) AS allergen_text, part(line, 3, 3) AS allergen_code_system,
    part(line, 4, 1) AS severity_code, part(line, 4, 2) AS severity_desc,
    field(line, 5) AS reaction_raw,
    list_min(string_split(reaction_raw, '~')) AS reaction_first,
    array_to_string(list_sort(string_split(reaction_raw, '~')), ', ') AS reaction_list,
    field(line, 6) AS id_dt_raw, hl7_instant(id_dt_raw) AS id_dt_tz,
    from_digits(regexp_extract(id_dt_raw, '^(\d{14}|\d{8})')) AS id_dt_ntz,
    from_digits(left(id_dt_raw, 8))::DATE AS id_dt_date,
    first_id_list AS patient_id_list
FROM tied_lines
WHERE segment_type = 'AL1'
