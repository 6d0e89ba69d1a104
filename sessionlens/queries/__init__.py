"""Predefined queries over a folder of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also
accept an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

The ``<QUERY>_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL, without skew
handling. The tests check each query's result against it.
"""
