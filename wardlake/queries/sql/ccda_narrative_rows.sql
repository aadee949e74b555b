SELECT file_name, section_number, table_row, headers, cells, start_raw, stop_raw, r.code_system, r.code
FROM xml_table_rows r JOIN xml_sections USING (section) JOIN xml_documents USING (delivery)
WHERE is_current
