"""Predefined jobs over a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write output
also take an ``output_dir``, which defaults to a new directory under the session's shared
checkpoint directory.
"""
