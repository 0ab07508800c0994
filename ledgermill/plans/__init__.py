"""Batch jobs. A job takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take ``target_dir``; without it they write to a new directory under
``spark.checkpoint.dir``.
"""
