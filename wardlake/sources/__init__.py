"""Readers for landing folders, the CSV and HL7 feeds, and Parquet datasets."""
