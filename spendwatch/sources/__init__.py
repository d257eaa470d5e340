"""Data sources and sinks: message topics, Parquet tables and relational databases."""
