WITH roles AS (
    SELECT role.* FROM xml_nodes role JOIN xml_nodes target ON target.node = role.parent
    WHERE role.name = 'patientRole' AND target.name = 'recordTarget'
    QUALIFY role.node = min(role.node) OVER (PARTITION BY role.delivery)
), telecoms AS (
    SELECT parent AS node,
        first(v['@value'][5:] ORDER BY n.node) FILTER (v['@value'] LIKE 'tel:%') AS phone,
        first(v['@value'][8:] ORDER BY n.node) FILTER (v['@value'] LIKE 'mailto:%') AS email
    FROM xml_nodes n WHERE name = 'telecom' GROUP BY parent
)
SELECT file_name, clean(v['id/@root']) AS patient_id_root, clean(v['id/@extension']) AS patient_id_extension,
    clean(v['patient/name/given']) AS given_name, clean(v['patient/name/family']) AS family_name,
    from_digits(left(clean(v['patient/birthTime/@value']), 8))::DATE AS date_of_birth,
    clean(v['patient/administrativeGenderCode/@code']) AS gender_code, clean(v['patient/raceCode/@code']) AS race_code,
    clean(v['patient/ethnicGroupCode/@code']) AS ethnicity_code,
    clean(v['patient/languageCommunication/languageCode/@code']) AS language_code,
    clean(v['addr/streetAddressLine']) AS street_address_line, clean(v['addr/city']) AS city,
    clean(v['addr/state']) AS state, clean(v['addr/postalCode']) AS postal_code, clean(v['addr/country']) AS country,
    clean(phone) AS phone, clean(email) AS email
FROM xml_documents LEFT JOIN roles USING (delivery) LEFT JOIN telecoms USING (node)
WHERE is_current AND problem IS NULL
