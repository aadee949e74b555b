SELECT file_name, section_number, title, code, code_system,
    (SELECT count(*) FROM xml_nodes WHERE parent = section AND name = 'entry')::INT AS entry_count
FROM xml_sections JOIN xml_documents USING (delivery)
WHERE is_current
