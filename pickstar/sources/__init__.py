"""Readers and writers: Parquet tables, the CSV export, JDBC and the catalog."""
