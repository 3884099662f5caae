"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output also accept ``output_dir``, which defaults to a scratch directory that lasts
for the lifetime of the application. Jobs that use the tree model load it from ``model_dir`` if
given, and fit a new one otherwise.

Most modules have a companion ``*_sql`` module with DuckDB reference queries, which the tests use
to verify each job's output.
"""
