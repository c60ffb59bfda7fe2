"""Publish results as plain Parquet directories for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.sources.parquet_files import replace_parquet
from starloom.sources.scratch import resolve_output_dir


def publish(
    df: DataFrame, output_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a job's result to the subdirectory ``name``, replacing any previous version, and read it back."""
    return replace_parquet(
        df, f"{resolve_output_dir(df.sparkSession, output_dir)}/{name}", partition_by
    )
