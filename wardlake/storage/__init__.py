"""Writes, row-level changes and file layout for Parquet tables registered in the catalog."""
