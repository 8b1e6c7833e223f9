"""Hospital encounter analytics on PySpark: ingest raw feeds, build masked stays and compute clinical KPIs."""

__version__ = "0.1.0"
