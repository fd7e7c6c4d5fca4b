"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that write data use a new scratch directory under ``spark.checkpoint.dir``; run the
corresponding job to keep the output. The ``*_sql`` modules define equivalent queries in DuckDB
SQL, and the tests compare the results.
"""
