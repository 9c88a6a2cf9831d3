"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables also take
``output_dir``; if it is omitted, they write to a scratch directory kept for the lifetime of the application.
Each package's ``sql`` module defines equivalent DuckDB queries, which the tests compare with the job results.
"""
