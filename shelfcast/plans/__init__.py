"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write tables put them under `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `.sql` files alongside the jobs contain equivalent queries in plain DuckDB SQL; see `plans.sql`.
"""
