"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "position",
    ranking: Callable[[], Column] = F.row_number,
) -> DataFrame:
    """Return the rows ranked in each group's top ``n``, with the 1-based rank from ``ranking`` in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit before the
    shuffle, so each task shuffles only its top rows per group, regardless of group size.
    """
    ranked_df = df.withColumn(
        rank_col, ranking().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    with_ties: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order, or all rows tied for first if ``with_ties``."""
    return top_n_per_group(
        df, keys, order_by, 1, "_position", F.rank if with_ties else F.row_number
    ).drop("_position")


def min_per_key_with_count(
    df: DataFrame, key: str, columns: Sequence[str], count_expr: Column
) -> DataFrame:
    """Return each key's minimum tuple of ``columns`` (nulls last) and the aggregate ``count_expr`` over its rows.

    Pre-aggregating a table this way before a join gives the minimum joined row and the joined row count while
    avoiding the join fan-out.
    """
    sort_fields = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    aggregated_df = df.groupBy(key).agg(
        F.expr(f"min(struct({sort_fields}))").alias("_least"), count_expr
    )
    return aggregated_df.select("*", *(f"_least.{column}" for column in columns)).drop(
        "_least"
    )
