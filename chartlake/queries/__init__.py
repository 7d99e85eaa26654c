"""Built-in queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write data use a new scratch store under `spark.checkpoint.dir`. The `sql` directory contains
independent DuckDB reference implementations of most queries, which the tests use to verify results.
"""
