SELECT 'csv_bronze_load' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM csv_bronze_load
UNION ALL SELECT 'hl7_bronze_load', 'bronze', count(*) FROM hl7_bronze_load
UNION ALL SELECT 'ccda_silver_load', 'silver', count(*) FROM ccda_silver_load
UNION ALL SELECT 'ccda_statements', 'silver', count(*) FROM ccda_statements
UNION ALL SELECT 'silver_patient_merge', 'silver', count(*) FROM silver_patient_merge
UNION ALL SELECT 'silver_encounters', 'silver', count(*) FROM silver_encounters
UNION ALL SELECT 'silver_allergy', 'silver', count(*) FROM silver_allergy
UNION ALL SELECT 'immunization_union', 'silver', count(*) FROM immunization_union
UNION ALL SELECT 'provider_crosswalk', 'silver', count(*) FROM provider_crosswalk
UNION ALL SELECT 'facility_crosswalk', 'silver', count(*) FROM facility_crosswalk
UNION ALL SELECT 'payer_crosswalk', 'silver', count(*) FROM payer_crosswalk
UNION ALL SELECT 'patient_dim', 'silver', count(*) FROM patient_dim
UNION ALL SELECT 'encounter_union', 'silver', count(*) FROM encounter_union
UNION ALL SELECT 'discharge_notifications', 'silver', count(*) FROM discharge_notifications
UNION ALL SELECT 'post_discharge_contacts', 'silver', count(*) FROM post_discharge_contacts
UNION ALL SELECT 'readmission_fact', 'gold', count(*) FROM readmission_fact
UNION ALL SELECT 'readmission_patient_dim', 'gold', count(*) FROM readmission_patient_dim
UNION ALL SELECT 'followup_kpi_monthly', 'gold', count(*) FROM followup_kpi_monthly
UNION ALL SELECT 'ade_summary', 'gold', count(*) FROM ade_summary
UNION ALL SELECT 'med_errors_per_1000_members', 'gold', count(*) FROM med_errors_per_1000_members
UNION ALL SELECT 'immunization_coverage', 'gold', count(*) FROM immunization_coverage
