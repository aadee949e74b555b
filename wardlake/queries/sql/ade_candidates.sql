SELECT * FROM silver_allergy
WHERE event_dt IS NOT NULL AND (
    lower(category) IN ('drug allergy', 'medication', 'miscellaneous contraindication')
    OR lower(standard_display)
        IN ('amoxicillin', 'penicillin', 'ibuprofen', 'aspirin', 'metformin', 'lisinopril', 'atorvastatin'))
