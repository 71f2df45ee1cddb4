"""Predefined queries over a deployment snapshot: a folder with one Parquet table per dataset.

Each query is a function of `(spark, folder)` that runs the library's jobs and reports on the snapshot's tables.
Jobs write to a scratch folder and never modify the snapshot. If a query can be expressed in SQL, an
independent DuckDB implementation is stored alongside it as `<name>.sql`.
"""
