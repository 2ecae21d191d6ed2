"""Predefined queries over a directory of input tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries with an exact result have
an equivalent DuckDB query in a constant named ``<QUERY>_SQL``, and the tests compare the two.
Queries that run a job write their tables to a new directory under ``spark.checkpoint.dir``.
"""
