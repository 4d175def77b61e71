"""Processing of uploaded CSV files. Each row holds a whole file in `csv_text` and may be delivered more than once."""
