"""Predefined queries over a folder of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a new
store in the cluster's shared folder and return the job's output. Where a query can be expressed
in SQL, the ``*_SQL`` constant after the function holds the DuckDB equivalent; the tests check
that both return the same result.
"""
