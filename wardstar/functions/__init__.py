"""Column expressions for names, dates, amounts, CSV parsing and validation rules; all run in the JVM."""
