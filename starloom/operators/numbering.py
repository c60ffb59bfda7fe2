"""Distributed assignment of consecutive row numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as the bigint column ``output_col``, counting from ``start`` in the given order.

    An unpartitioned ``row_number()`` runs in a single task. Here each task sorts and numbers one range partition,
    and only the partition sizes are collected to convert local offsets to global row numbers. The partitions are
    materialized first, so losing an executor cannot change the numbering. Tied rows get consecutive numbers.
    """
    return add_row_numbers_with_count(df, order_by, output_col, start)[0]


def add_row_numbers_with_count(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int
) -> tuple[DataFrame, int]:
    """Return the result of :func:`add_row_numbers` and its row count, without an extra pass."""
    # Use the input partition id as a tiebreaker so that a skewed sort key can span several range partitions.
    partitioned_df = df.withColumn("_range", F.spark_partition_id()).repartitionByRange(
        *order_by, "_range"
    )
    partitioned_df = materialize(
        with_partition_offsets(partitioned_df.sortWithinPartitions(*order_by)),
        "numbering",
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    return offsets_to_row_numbers(
        partitioned_df, partition_sizes, output_col, start
    ), sum(partition_sizes.values())


def with_partition_offsets(df: DataFrame) -> DataFrame:
    """Add each row's partition id (``_range``) and offset in it (``_place``). Both are unstable until materialized."""
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return df.withColumns({"_range": F.spark_partition_id(), "_place": row_offset})


def offsets_to_row_numbers(
    df: DataFrame, partition_sizes: Mapping[int, int], output_col: str, start: int = 1
) -> DataFrame:
    """Convert materialized offsets to row numbers from ``start``, given the row count of each ``_range`` partition."""
    partition_starts = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    start_expr = f"array({', '.join(f'{partition_start}L' for partition_start in partition_starts)})[_range]"
    return df.withColumn(output_col, F.expr(f"{start_expr} + _place")).drop(
        "_range", "_place"
    )


def sort_key_by_values(values: Sequence[str], column: str) -> Column:
    """Return a sort key that orders ``column`` by its position in ``values``."""
    return F.array_position(F.lit(list(values)), F.col(column))
