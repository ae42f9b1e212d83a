"""Data sources and sinks: topics, Parquet tables, databases and working directories."""
