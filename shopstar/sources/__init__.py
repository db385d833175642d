"""Readers and writers for raw inputs (Parquet or CSV exports) and the CSV master export."""
