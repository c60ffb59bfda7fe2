"""Starloom: a sales data warehouse for three companies, with reports, models and market basket analysis on Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame algorithms and ``sources`` all I/O.
Jobs are built on these packages: batch jobs in ``plans`` and streaming jobs in ``streaming``.
"""
