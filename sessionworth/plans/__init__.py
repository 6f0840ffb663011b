"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains named Parquet tables, such as ``train_events.parquet``. Queries that
write take an optional ``output`` directory, which defaults to a new path under the shared
checkpoint directory. Each ``_sql`` module provides plain DuckDB SQL equivalents of the queries in
the matching Spark module, which the tests use as an independent reference.
"""
