"""Ready-to-run jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

A job connects the tables in a data directory to operators, streams and sinks, and is configured
through keyword arguments. Each module has a companion ``<module>_sql`` with equivalent DuckDB
queries, which the tests use as reference implementations.
"""
