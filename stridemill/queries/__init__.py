"""Predefined queries: functions that take a Spark session and a data directory and return a DataFrame.

Queries that write tables or files take an optional ``output_dir``, which defaults to a new path in
the shared scratch directory. Each ``*_sql`` module provides DuckDB reference SQL for the
corresponding query module, and the tests compare their results.
"""
