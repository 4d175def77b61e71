"""Data profiling of raw admissions before cleaning."""
