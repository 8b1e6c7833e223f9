"""Data quality checks for landed files, bronze records and stays."""
