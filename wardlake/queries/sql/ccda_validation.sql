WITH counted AS (
    SELECT *, (SELECT count(*) FROM xml_sections s WHERE s.delivery = d.delivery)::INT AS sections FROM xml_documents d
)
SELECT file_name, load_ts, coalesce(problem, CASE WHEN sections = 0 THEN 'no_sections' END) AS problem,
    if(counted.problem IS NULL, 'parsed', 'rejected') AS status,
    if(sections > 0, 'parsed', 'rejected') AS strict_status,
    CASE WHEN counted.problem IS NULL THEN sections END AS section_count
FROM counted
