"""Batch jobs, with one package per subject area.

In each package, ``jobs`` contains the entry points. They take a SparkSession and a data directory, and those that
write also take an output directory. The other modules contain the underlying DataFrame transformations, and ``sql``
provides the DuckDB reference queries that the tests compare job output against.
"""
