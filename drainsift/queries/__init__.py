"""Predefined queries over a directory of telemetry tables.

Every query takes ``(spark, data_dir)`` and returns a flat DataFrame. Queries that run a job write its output to a new
directory under ``spark.checkpoint.dir``. The ``*_SQL`` constant after a query is a naive DuckDB SQL equivalent, which
the tests use as an independent reference implementation.
"""
