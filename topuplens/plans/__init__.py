"""Ready-made queries.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``<name>.parquet``) and returns a DataFrame.  Batch queries are lazy;
jobs that write tables or run streams do their writes first and return the
written result read back.
"""
