"""Batch jobs that apply the operators and models to the exam tables.

Every job takes a SparkSession and the directory of the input tables, and returns its result as a DataFrame. A job
that writes tables or models also takes ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job's result can be expressed in SQL, the matching ``*_sql`` module provides a DuckDB
reference query, and the tests compare the two.
"""
