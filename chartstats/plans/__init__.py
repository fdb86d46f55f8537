"""Batch jobs: ``exports`` (raw text), ``archive`` (typed entries) and ``models``.

Every job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that write
output also accept an ``output_dir`` and write each dataset to a subdirectory of it. If it is
omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
