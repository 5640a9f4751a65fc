"""I/O for input tables, export archives, persisted Parquet tables and the catalog."""
