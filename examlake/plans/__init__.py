"""Entry points that run each job and report on an export, as functions of ``(spark, data_dir)``.

An export is a read-only directory with one ``<table>.parquet`` per table. Jobs that write tables put
them in a new directory under ``spark.checkpoint.dir`` and return what they read back from there.
This makes the plans a safe way to dry-run a load, or to backfill a live table, on real data.
"""
