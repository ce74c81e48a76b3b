"""Predefined plans that run jobs and reports on a directory of input tables.

Each plan is a function that takes `(spark, data_dir)` and returns a DataFrame. Any output is
written to a new workspace under `spark.checkpoint.dir`; inputs are never modified.
"""
