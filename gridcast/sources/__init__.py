"""Data I/O: table schemas, Parquet and CSV files, persisted tables and job output."""
