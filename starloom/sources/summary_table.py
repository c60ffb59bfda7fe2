"""Aggregate tables that are updated incrementally with each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from starloom.sources import files
from starloom.sources.stored_table import Batch, StoredTable


class SummaryTable(StoredTable):
    """A merge-on-read table with one row of aggregates per ``key``. Merging sums numbers and unions arrays as sets.

    A merge writes only the keys in its batch, sorted to enable data skipping, and a read combines each key's partial
    aggregates. At ``max_parts`` the newest parts are compacted into one. Compaction is size-tiered: an older part is
    included only once the newer ones total half its size, so small batches never trigger a rewrite of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_parts: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.max_parts = max_parts

    @property
    def layout(self) -> dict[str, Any]:
        return {"key": self.key, "max_parts": self.max_parts}

    def merge(self, aggregates_df: DataFrame, batch: Batch) -> None:
        """Merge one batch's aggregates (one row per key) into the table. Skip the batch if it is already committed."""
        if self.has_batch(batch):
            return
        if len(self._state.folders) < self.max_parts:
            self.append(aggregates_df, batch)
        else:
            self.rewrite(
                self._newest_parts(),
                lambda parts_df: self._combined(parts_df.unionByName(aggregates_df)),
                batch,
            )

    def _newest_parts(self) -> list[str]:
        selected, selected_bytes = [], 0
        for folder in reversed(self._state.folders):
            part_bytes = files.size(self.spark, f"{self.path}/{folder}")
            if selected and part_bytes > 2 * selected_bytes:
                break
            selected = [*selected, folder]
            selected_bytes = selected_bytes + part_bytes
        return selected

    def _write(self, df: DataFrame) -> list[str]:
        return super()._write(df.sortWithinPartitions(*self.key))

    def _read(self, folders: Sequence[str]) -> DataFrame:
        parts_df = super()._read(folders)
        return self._combined(parts_df) if len(folders) > 1 else parts_df

    def _combined(self, parts_df: DataFrame) -> DataFrame:
        agg_exprs = [
            _merge_aggregate(field).alias(field.name)
            for field in parts_df.schema
            if field.name not in self.key
        ]
        return parts_df.groupBy(*self.key).agg(*agg_exprs).select(*parts_df.columns)


def _merge_aggregate(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return F.array_distinct(F.flatten(F.collect_list(field.name)))
    return F.sum(field.name)
