"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

All jobs also accept ``store_dir`` (see ``storage.ledger.Ledger``), and time-dependent jobs accept
``now``. If a job has an equivalent SQL query, it is in ``sql/`` under the job's name.
"""
