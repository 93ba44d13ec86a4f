"""Public query API.

Each query takes a SparkSession and the raw data directory, and returns a DataFrame. Queries that
store their result also take an ``output_dir``, which defaults to a new scratch directory.
"""
