"""Predefined queries over a directory of Parquet tables.

Each takes ``(spark, sf_dir)``, where ``sf_dir`` holds one ``<name>.parquet`` per table, and returns
a DataFrame. Where the result can be expressed in SQL, a ``*_SQL`` constant next to the query holds
the DuckDB equivalent, and the tests compare the two.
"""
