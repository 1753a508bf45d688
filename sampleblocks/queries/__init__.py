"""Predefined queries that run the library's jobs and operators on the standard tables of a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output files are written to the cluster's
shared directory. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the
equivalent DuckDB query, and the tests compare the two.
"""
