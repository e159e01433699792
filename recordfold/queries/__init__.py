"""Every job and report, exposed as a function that takes `(spark, data_dir)` and returns a DataFrame.

Queries never modify `data_dir`. Jobs that write run in a new directory under `spark.checkpoint.dir`,
on their own copy of the stored table. The `*_sql` modules provide independent DuckDB SQL reference
implementations for the tests.
"""
