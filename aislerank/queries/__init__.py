"""Predefined queries over a directory of Parquet tables. Each takes `(spark, data_dir)`.

Queries that write data use a new directory under `spark.checkpoint.dir`; the underlying jobs in
`aislerank.plans` and `aislerank.streaming` accept persistent paths. Each module has a companion
`_sql` module with DuckDB reference queries, which the tests use to verify its exact results.
"""
