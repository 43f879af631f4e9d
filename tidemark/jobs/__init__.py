"""Ready-made jobs over a folder of input tables.

Each job is a function ``job(spark, base_dir)`` that reads the tables it
needs from ``base_dir`` (``<base_dir>/<name>.parquet``) and returns a
DataFrame.  Where a job's answer can be stated in plain SQL, the SQL sits
beside it as a constant (DuckDB dialect, tables registered as views under
their names); the test suite compares the two.
"""
