"""Predefined jobs that run on a directory of Parquet tables with default settings.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data
also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
