"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables described in ``sources.inputs``. Queries that write tables
use a scratch lake on shared storage, which lasts until the application ends.
"""
