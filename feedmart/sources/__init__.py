"""Data sources and sinks: Parquet tables, load files, progress records and the live feed."""
