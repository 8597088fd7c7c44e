"""Batch jobs that connect operators to input tables and outputs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept
``out_dir`` and overwrite any previous output there. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir``.
"""
