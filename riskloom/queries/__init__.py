"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory stores each table as ``<name>.parquet``, including the saved model's tables.
Queries that run a job write its output to a scratch folder. Where a result can be expressed in
plain SQL, a constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""
