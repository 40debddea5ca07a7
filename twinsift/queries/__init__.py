"""Predefined queries over a folder containing the tables in ``twinsift.sources.tables``.

Each takes a SparkSession and that folder, calls the library with its tables and settings, and returns a DataFrame.
Queries that write files also take ``work_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
