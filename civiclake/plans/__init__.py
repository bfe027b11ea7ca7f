"""Jobs: each reads lake tables from a folder and returns a DataFrame.

Every public job function takes ``(spark, base_dir)`` where ``base_dir`` is
the lake folder holding one Parquet dataset per table, and has a companion
that works on DataFrames for reuse and testing.
"""
