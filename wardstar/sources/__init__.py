"""I/O for table directories, CSV files, scratch data and atomically committed tables."""
