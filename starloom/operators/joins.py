"""Skew-resistant equi-joins.

A side is broadcast only if its size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise hot keys are
detected from a sample and salted. Each hot key gets a number of salt buckets proportional to its share of the rows:
its rows are distributed across those buckets, and the matching rows on the other side are replicated to each one.
Sampling affects only the partitioning, never the join result.

Spark's adaptive skew join handling is not enough on its own. It does not apply when one side is an aggregate or the
result is grouped by the join key, and it cannot split the inner side of an outer join.

List ID columns before low-cardinality keys such as the company: Spark sorts much faster when the first key differs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize

NULL_SAFE_KEY = "_null_safe_key"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS_PER_SALT = 10
_SALTS_PER_PARTITION = 4
_MAX_IN_LIST_VALUES = 200
# For longer IN lists, Parquet uses only the min and max values to skip pages.
_VALUES_PER_IN_LIST = 10


def is_sampled() -> Column:
    """Return a predicate that selects a random sample of rows for hot key detection."""
    return F.rand(0) < _SAMPLE_FRACTION


class KeySample:
    """A sample of ``rows`` shared by several joins for hot key detection. It is computed lazily, at most once.

    Set ``is_drawn`` if ``rows`` has already been filtered with :func:`is_sampled`.
    """

    def __init__(self, rows: DataFrame | None, is_drawn: bool = False) -> None:
        self._rows = rows
        self._is_drawn = is_drawn

    @cached_property
    def drawn(self) -> DataFrame | None:
        if self._rows is None or self._is_drawn:
            return self._rows
        return (
            None
            if _is_tiny(self._rows)
            else materialize(self._rows.filter(is_sampled()), "key-sample")
        )


# Pass as ``probe`` to skip hot key detection when the join keys are known to be unique.
NO_HOT_KEYS = KeySample(None)
SkewSampleSource = DataFrame | KeySample


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    return estimate_size_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def materialize_if_large(lookup: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table unless it is already estimated to be small enough to broadcast.

    The planner overestimates sizes after filters and joins, so the materialized result may still be broadcastable.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup, label)


def materialize_for_join(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Materialize expensive ``rows`` if a join to ``lookup`` would sample them and therefore compute them twice."""
    return rows if fits_broadcast(lookup) else materialize(rows, "join-input")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: SkewSampleSource | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key; ``how`` is left, inner, left_semi or left_anti.

    Hot keys are detected in ``probe``, which defaults to ``rows``. Pass the upstream table when ``rows`` is
    expensive to recompute. Select only the required columns of ``rows`` first, because salting hashes all of them.

    Unless the lookup is broadcast, the join runs in at least ``min_tasks`` tasks if that exceeds the session default.
    Spark sizes tasks by compressed bytes, and sorting the rows can take many times that much memory.
    """
    keys = list(keys)
    if _should_broadcast(lookup, to=rows):
        return rows.join(F.broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(rows if probe is None else probe, keys, min_tasks)
    if hot_keys is None:
        rows, lookup = _repartition_for_join(min_tasks, keys, rows, lookup)
        return rows.join(
            lookup.hint("shuffle_hash") if fits_broadcast(lookup) else lookup, keys, how
        )
    salted = _add_salt(rows, keys, hot_keys, "_slice")
    replicated = _replicate_for_salts(lookup, keys, hot_keys, "_slice")
    salted, replicated = _repartition_for_join(
        min_tasks, [*keys, "_slice"], salted, replicated
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def fan_out_join(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: SkewSampleSource | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join`, but handle hot keys on either side; ``how`` is inner or left."""
    keys = list(keys)
    if _should_broadcast(children, to=parents):
        return parents.join(F.broadcast(children), keys, how)
    children = children.dropna(subset=keys)
    hot_keys = find_hot_keys(children, keys)
    if hot_keys is None:
        return lookup_join(parents, children, keys, how, probe)

    salted = _add_salt(children, keys, hot_keys, "_child_slice").withColumn(
        "_matched", F.lit(True)
    )
    replicated = _with_salt_count(
        _replicate_for_salts(parents, keys, hot_keys, "_child_slice"), keys, hot_keys
    )
    joined = lookup_join(
        replicated.withColumnRenamed("_slices", "_child_slices"),
        salted,
        [*keys, "_child_slice"],
        how,
    )
    # A parent with a hot key matches in at least one salt bucket, so drop its null-padded replicas from the others.
    return joined.filter("_matched OR _child_slices = 1").drop(
        "_child_slice", "_child_slices", "_matched"
    )


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history``, which may contain duplicate keys."""
    existing_keys = history.select(*keys)
    if not _should_broadcast(existing_keys, to=batch):
        existing_keys = prefilter_by_keys(existing_keys, batch, keys).distinct()
    return lookup_join(batch, existing_keys, keys, "left_anti")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``batch`` if the batch is small and the table is large; else return it as is.

    With the filter, a subsequent join of the two scans the large table but does not shuffle it.
    """
    batch_keys = batch.select(*keys)
    if (
        fits_broadcast(table)
        or not fits_broadcast(batch_keys)
        or estimate_size_bytes(table) < 10 * estimate_size_bytes(batch_keys)
    ):
        return table
    return table.join(F.broadcast(batch_keys), list(keys), "left_semi")


def null_safe_key(*columns: str) -> Column:
    """Combine the columns into a single join key, aliased :data:`NULL_SAFE_KEY`, in which nulls compare equal."""
    return F.struct(*columns).alias(NULL_SAFE_KEY)


def build_range_filter(rows: DataFrame, column: str, per: Sequence[str] = ()) -> Column:
    """Build a predicate that restricts another table's ``column`` to the min/max range found in ``rows``.

    ``per`` lists non-null, low-cardinality columns, such as the company, to compute a separate range per group.
    The predicate is pushed down to the scan, so a batch of recent IDs skips most files of a large history table.
    """
    return build_filter_from_ranges(
        rows.groupBy(*per).agg(F.min(column), F.max(column)).collect(), column, per
    )


def build_filter_from_ranges(
    ranges: Iterable[Sequence], column: str, per: Sequence[str] = ()
) -> Column:
    """Build a predicate like :func:`build_range_filter` from precomputed ``(*per_values, min, max)`` ranges."""
    in_any_range = F.lit(False)
    for *group_values, min_value, max_value in ranges:
        in_range = F.col(column).between(min_value, max_value)
        for name, value in zip(per, group_values):
            in_range &= F.col(name) == value
        in_any_range |= in_range
    return in_any_range


def build_value_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate for another table that matches at least the ``column`` values in ``batch``, including null.

    A small set of values becomes IN lists, so a scan of sorted files reads only the matching pages. Larger sets fall
    back to a range filter.
    """
    values = [
        value
        for (value,) in batch.select(column)
        .distinct()
        .limit(_MAX_IN_LIST_VALUES + 1)
        .collect()
    ]
    if len(values) > _MAX_IN_LIST_VALUES:
        return build_range_filter(batch, column) | F.isnull(column)
    non_null_values = [value for value in values if value is not None]
    predicate = F.isnull(column) if None in values else F.lit(False)
    for start in range(0, len(non_null_values), _VALUES_PER_IN_LIST):
        predicate |= F.col(column).isin(
            non_null_values[start : start + _VALUES_PER_IN_LIST]
        )
    return predicate


def find_hot_keys(
    rows: SkewSampleSource, keys: Sequence[str], min_tasks: int = 1
) -> DataFrame | None:
    """Return each hot ``_key``, including null, with its salt bucket count as ``_slices``, or None if there are none.

    A key is hot if its rows exceed one salt bucket. A bucket is a fixed fraction of a shuffle partition, so the
    partition count bounds the number of hot keys.
    """
    if isinstance(rows, KeySample):
        sample = rows.drawn
    else:
        sample = (
            None
            if _is_tiny(rows)
            else rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
        )
    if sample is None:
        return None
    spark = sample.sparkSession
    key_counts = sample.groupBy(F.struct(*keys).alias("_key")).count()
    sample_size = key_counts.agg(F.sum("count")).scalar()
    rows_per_salt = F.greatest(
        sample_size / _total_salt_buckets(spark, min_tasks),
        F.lit(_MIN_SAMPLED_ROWS_PER_SALT),
    )
    hot_keys = key_counts.select(
        "_key", F.ceil(F.col("count") / rows_per_salt).cast("int").alias("_slices")
    ).filter("_slices > 1")
    arrow_table = hot_keys.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which tends to be too high after filters and joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _is_tiny(rows: DataFrame) -> bool:
    """Return whether ``rows`` is so far below the broadcast threshold that sampling or shuffling is not worthwhile."""
    return 4 * estimate_size_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def _should_broadcast(side: DataFrame, to: DataFrame) -> bool:
    """Return whether ``side`` is tiny, or is broadcastable and no larger than ``to``.

    Broadcasting the larger side would leave all the work to the few tasks that read the smaller one.
    """
    return _is_tiny(side) or (
        fits_broadcast(side) and estimate_size_bytes(side) <= estimate_size_bytes(to)
    )


def _default_partition_counts(spark: SparkSession) -> tuple[int, int]:
    """Return the initial shuffle partition count and the count that AQE may coalesce a large shuffle down to."""
    return (
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _repartition_for_join(
    num_tasks: int, keys: Sequence[str], *sides: DataFrame
) -> Sequence[DataFrame]:
    """Repartition the join sides by ``keys`` into ``num_tasks`` partitions, unless Spark would use that many anyway."""
    if num_tasks == 1 or num_tasks <= min(
        _default_partition_counts(sides[0].sparkSession)
    ):
        return sides
    return [side.repartition(num_tasks, *keys) for side in sides]


def _total_salt_buckets(spark: SparkSession, min_tasks: int) -> int:
    return _SALTS_PER_PARTITION * max(min_tasks, *_default_partition_counts(spark))


def _with_salt_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    joined = rows.withColumn("_key", F.struct(*keys)).join(
        F.broadcast(hot_keys), "_key", "left"
    )
    return joined.drop("_key").fillna({"_slices": 1})


def _add_salt(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    """Assign each row to one of its key's salt buckets."""
    # The partition ID spreads out duplicate rows and, unlike a random number, is stable across task retries.
    row_hash = F.hash(F.spark_partition_id(), *rows.columns)
    return (
        _with_salt_count(rows, keys, hot_keys)
        .withColumn(salt_col, F.pmod(row_hash, "_slices"))
        .drop("_slices")
    )


def _replicate_for_salts(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row to all of its key's salt buckets."""
    all_salts = F.expr("explode(sequence(0, _slices - 1))")
    return (
        _with_salt_count(rows, keys, hot_keys)
        .withColumn(salt_col, all_salts)
        .drop("_slices")
    )
