"""Predefined jobs.

Every job takes ``(spark, source)`` and returns a DataFrame. ``source`` is a directory containing
``<table>.parquet`` for each input, or a mapping from input names to paths or catalog tables. Jobs that
write data take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
