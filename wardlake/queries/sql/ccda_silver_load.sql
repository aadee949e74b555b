SELECT d.file_name, if(problem IS NULL, 'parsed', 'rejected') AS status,
    CASE problem
        WHEN 'empty' THEN 'empty input'
        WHEN 'malformed' THEN 'XML parse failed'
        WHEN 'wrong_root' THEN 'Root element is not ClinicalDocument.'
        ELSE 'OK'
    END AS reason,
    CASE WHEN problem IS NULL THEN d.patient_id END AS patient_id,
    CASE WHEN problem IS NULL THEN d.document_id END AS document_id,
    count(*) FILTER (record_type = 'medications') AS count_medications,
    count(*) FILTER (record_type = 'vitals') AS count_vitals,
    count(*) FILTER (record_type = 'results') AS count_results,
    count(*) FILTER (record_type = 'problems') AS count_problems,
    count(*) FILTER (record_type = 'procedures') AS count_procedures,
    count(*) FILTER (record_type = 'encounters') AS count_encounters,
    count(*) FILTER (record_type = 'immunizations') AS count_immunizations,
    count(*) FILTER (record_type = 'functional_status') AS count_functional_status,
    count(*) FILTER (record_type = 'allergies') AS count_allergies,
    count(*) FILTER (record_type = 'plan_of_care') AS count_plan_of_care,
    count(*) FILTER (record_type = 'social_history') AS count_social_history
FROM xml_documents d LEFT JOIN ccda_statements s ON s.file_name = d.file_name
WHERE is_current
GROUP BY d.file_name, problem, d.patient_id, d.document_id
