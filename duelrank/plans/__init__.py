"""Spark job entry points.

Each job is a function that takes a session and a data directory and returns a DataFrame. Jobs that
write output accept an ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir`` and log the path. Each module has a companion ``*_sql.py`` with DuckDB
reference queries for the jobs expressible in SQL, and the tests compare job results against them.
"""
