"""Clean raw admissions to build the staging table."""
