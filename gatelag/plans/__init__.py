"""Named queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

The ``<topic>_sql`` modules contain equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
