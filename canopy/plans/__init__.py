"""Runnable jobs: each reads its tables from a data folder and returns its result.

Every ``run_*`` function takes ``(spark, base_dir, **parameters)``; defaults are
the documented ones. SQL constants beside a job state the same result in plain
SQL over tables registered as views under their names; tests compare the two.
"""
