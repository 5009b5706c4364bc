"""Predefined queries that run the jobs and analyses on a directory of input tables.

Each takes ``(spark, tables)`` and returns a DataFrame. Queries that write data use a new directory
under ``spark.checkpoint.dir`` and return the stored output. ``sql/`` contains unoptimized DuckDB
reference implementations of most queries; the tests compare their results with Spark's.
"""
