"""Batch jobs, one module per domain.

Every report is available twice: as a function over DataFrames (for
composition and tests) and as a job taking ``(spark, data_dir)`` that reads
the raw tables from ``data_dir`` and returns the report as a DataFrame.
"""
