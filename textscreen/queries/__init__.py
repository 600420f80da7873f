"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files use a
new directory under ``spark.checkpoint.dir``. Constants ending in ``_SQL`` hold the equivalent
DuckDB SQL, which the tests use as a reference.
"""
