"""Readers and writers for the Parquet input tables, platform CSV exports, and the fact table's CSV export."""
