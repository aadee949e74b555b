SELECT file_name, start_raw, stop_raw, description, code_system, code, count(*) AS copies
FROM ccda_medications GROUP BY ALL HAVING count(*) > 1 ORDER BY copies DESC
