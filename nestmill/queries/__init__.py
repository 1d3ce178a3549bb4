"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the raw tables as ``NAME.parquet``. Queries write any output to a new
directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql.py`` with equivalent
DuckDB SQL, which the tests use to compute expected results.
"""
