"""Parse raw feed data into tables: CSV lines, HL7 v2 segments and C-CDA documents."""
