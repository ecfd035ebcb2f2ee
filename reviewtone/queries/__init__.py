"""Predefined queries over a folder of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Each ``*_sql``
module holds reference implementations of the matching module's queries in plain DuckDB SQL; the
tests compare the two.
"""
