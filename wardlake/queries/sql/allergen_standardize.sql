SELECT filename, file_row_number, message_id, patient_id, clean(allergen_code) AS iuis_code_text,
    coalesce(
        (SELECT min(clean(m.normalized_display)) FROM allergen_map m
            WHERE lower(clean(m.iuis_code_text)) = lower(clean(allergen_code))),
        CASE
            WHEN lower(clean(allergen_code)) SIMILAR TO 'der ?[fp] ?[0-9]' THEN 'House dust mite (organism)'
            WHEN lower(clean(allergen_code)) SIMILAR TO 'ara ?h ?[0-9]' THEN 'Peanut (substance)'
            WHEN lower(clean(allergen_code)) SIMILAR TO 'can ?f ?[0-9]' THEN 'Animal dander (substance)'
            WHEN lower(clean(allergen_code)) SIMILAR TO '(jug ?r|che ?a) ?[0-9]' THEN 'Tree nut (substance)'
            WHEN lower(clean(allergen_code)) SIMILAR TO 'pen ?n ?[0-9]' THEN 'Mold (organism)'
            ELSE 'Allergy to substance (finding)'
        END) AS normalized_display
FROM hl7_al1
