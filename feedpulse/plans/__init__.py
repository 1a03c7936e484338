"""Named queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

A query that runs a job gives it a new directory under `spark.checkpoint.dir` and returns the job's
stored output. The `*_sql` modules define equivalent DuckDB SQL queries for the tests.
"""
