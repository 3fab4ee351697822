"""Named queries: each takes a SparkSession and an input directory and returns a DataFrame.

Queries run the library's jobs and operators on the tables described in
:mod:`slowspot.sources.datasets`. Any output is written to a new location in the shared directory,
so inputs are never modified. Each module has a companion ``_sql`` module with equivalent DuckDB
SQL, which the tests use as a reference.
"""
