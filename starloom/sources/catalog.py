"""Open stored tables by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import files
from starloom.sources.stored_table import StoredTable, read_table_definition
from starloom.sources.summary_table import SummaryTable


def open_table(spark: SparkSession, path: str) -> StoredTable | None:
    """Open the table at ``path`` with its last committed schema and layout. Return None if it does not exist."""
    definition = read_table_definition(spark, path)
    if definition is None:
        return None
    schema, layout = definition
    return (SummaryTable if "key" in layout else StoredTable)(
        spark, path, schema, **layout
    )


def tables_in(spark: SparkSession, directory: str) -> dict[str, StoredTable]:
    """Return the tables directly under ``directory``, keyed by name."""
    tables = {
        name: open_table(spark, f"{directory}/{name}")
        for name in files.list_folders(spark, directory)
    }
    return {name: table for name, table in tables.items() if table is not None}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a stored table or a published Parquet directory."""
    table = open_table(spark, path)
    if table is not None:
        return table.read()
    if not files.exists(spark, path) or any(
        name.startswith("write_id=") for name in files.list_folders(spark, path)
    ):
        raise FileNotFoundError(f"There is no stored table in {path}.")
    return spark.read.parquet(path)
