"""Models trained on warehouse data: readmission risk and patient matching."""
