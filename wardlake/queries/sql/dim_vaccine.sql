WITH listed(code, clinical_group, vaccine_name) AS (
    -- The clinical group and standard name of each CVX vaccine code.
    VALUES ('140', 'flu', 'Influenza seasonal injectable preservative free'),
        ('33', 'ppv', 'Pneumococcal polysaccharide vaccine, 23-valent'),
        ('133', 'pcv13', 'Pneumococcal conjugate PCV 13'), ('208', 'covid19', 'COVID-19 mRNA (30 mcg/0.3mL)'),
        ('113', 'td', 'Td (adult) 5 Lf tetanus toxoid PF adsorbed'), ('115', 'tdap', 'Tdap'),
        ('49', 'hib', 'Hib (PRP-OMP)'), ('62', 'hpv', 'HPV quadrivalent'), ('52', 'hepA_adult', 'Hep A adult'),
        ('83', 'hepA_ped', 'Hep A ped/adol 2 dose'), ('43', 'hepB_adult', 'Hep B adult'),
        ('08', 'hepB_ped', 'Hep B adolescent/pediatric'), ('03', 'mmr', 'MMR'), ('21', 'varicella', 'Varicella'),
        ('10', 'ipv', 'IPV'), ('20', 'dtap', 'DTaP'), ('119', 'rotavirus', 'Rotavirus monovalent'),
        ('114', 'meningococcal', 'Meningococcal MCV4P'), ('121', 'zoster', 'Zoster vaccine live')
)
SELECT code, coalesce(min(clinical_group), 'other') AS clinical_group,
    coalesce(min(vaccine_name), min(description)) AS vaccine_name
FROM immunization_union LEFT JOIN listed USING (code)
GROUP BY code
