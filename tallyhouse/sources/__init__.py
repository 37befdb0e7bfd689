"""Schema definitions and I/O for CSV files, Parquet tables and run files."""
