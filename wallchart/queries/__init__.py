"""Built-in queries. Each takes a session and a directory of ``<table>.parquet`` inputs and returns a DataFrame.

Inputs are never modified: queries that write data use a new store under ``spark.checkpoint.dir``.
A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
