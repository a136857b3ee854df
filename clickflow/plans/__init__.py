"""Batch jobs.

Each job is a pure function of DataFrames plus a ``run_<job>(spark, data_dir)`` entry
that reads the shop's tables from ``data_dir`` and calls it.  Where a job's result can
be stated in SQL, the module carries that SQL as a constant (DuckDB dialect, over the
raw tables registered under their names); the tests compare the job with it.
"""
