-- The statements of every parsed delivery, current or not.
SELECT delivery, is_current, is_first, file_name, patient_id, document_id, patient_ids_all, 'CCDA' AS source_system,
    record_type, start_raw, stop_raw, ccda_wall(start_raw) AS start_iso, ccda_wall(stop_raw) AS stop_iso,
    description, stated.code_system, stated.code, value, unit
FROM (SELECT * FROM xml_coded_statements UNION ALL SELECT * FROM xml_fallback_statements) stated
JOIN xml_sections USING (section)
JOIN xml_documents USING (delivery)
