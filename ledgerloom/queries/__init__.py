"""Predefined queries over a snapshot, a directory that stores each table as `<name>.parquet`.

Every query takes `(spark, data_dir)` and returns a DataFrame. The snapshot is never modified.
Queries that run a job use a new store, seeded from the snapshot and located under
`spark.checkpoint.dir`, and return the job's published output.

Each module has a companion `*_sql` module with independent reference queries in DuckDB SQL.
"""
