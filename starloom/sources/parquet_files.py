"""Shared Parquet writers, used for all internal writes and to publish results for external readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.sources import files

# Large enough to dictionary-encode dates, companies and categories. Ids and prices quickly exceed it and fall back
# to plain encoding, which takes half the time that Parquet would spend building large dictionaries for them.
_DICTIONARY_BYTES = 16 * 1024


def write_parquet(
    df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None
) -> None:
    """Write ``df`` to a new directory, optionally partitioned by ``partition_by``. Fail if ``path`` exists."""
    writer = df.write.option("parquet.dictionary.page.size", _DICTIONARY_BYTES)
    writer.parquet(path, mode="errorifexists", partitionBy=partition_by or None)


def replace_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the plain Parquet directory ``path`` with ``df`` and read it back. See :func:`files.superseding`."""
    spark = df.sparkSession
    schema = df.schema.toNullable()
    with files.superseding(spark, path) as staging_path:
        write_parquet(df, staging_path, partition_by)
    return spark.read.schema(schema).parquet(path).to(schema)
