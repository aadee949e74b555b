"""Spark jobs that compute quality measures from clinical feeds (CSV extracts, HL7 v2, C-CDA)."""
