import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import (
    anti_join_history,
    fan_out_join,
    find_hot_keys,
    build_range_filter,
    lookup_join,
    prefilter_by_keys,
)
from starloom.sources.scratch import materialize
from tests.support import get_physical_plan, collect_sorted_rows, settings, create_df

JOIN_KEYS = ["company", "key"]


def create_keyed_df(spark, num_rows, key_expr, value_col):
    return spark.range(num_rows, numPartitions=3).selectExpr(
        "'AW' AS company", f"bigint({key_expr}) AS key", f"id AS {value_col}"
    )


def compute_count_and_checksum(df):
    """Return the row count and an order-independent checksum."""
    row_json = F.to_json(F.struct(*sorted(df.columns)))
    return df.agg(F.count("*"), F.sum(F.hash(row_json))).first()


def get_max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def fixed_partitions(spark, no_broadcasts):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        yield


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_matched_unmatched_and_null_hot_keys(
    spark, no_broadcasts, how
):
    fact_df = create_keyed_df(
        spark,
        40_000,
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id % 900 END",
        "line",
    )
    lookup_df = create_keyed_df(spark, 1000, "nullif(id % 600, 5)", "label")
    assert {row._key.key for row in find_hot_keys(fact_df, JOIN_KEYS).collect()} == {
        7,
        -1,
        None,
    }
    assert compute_count_and_checksum(
        lookup_join(fact_df, lookup_df, JOIN_KEYS, how)
    ) == compute_count_and_checksum(fact_df.join(lookup_df, JOIN_KEYS, how))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_fan_out_join_matches_plain_join_with_hot_keys_on_either_side(
    spark, no_broadcasts, how
):
    parent_df = create_keyed_df(
        spark,
        12_000,
        "CASE WHEN id % 2 = 0 THEN 2 WHEN id > 100 THEN id % 4000 END",
        "parent",
    )
    child_df = create_keyed_df(
        spark,
        24_000,
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id % 2001 END",
        "child",
    )
    assert compute_count_and_checksum(
        fan_out_join(parent_df, child_df, JOIN_KEYS, how)
    ) == compute_count_and_checksum(parent_df.join(child_df, JOIN_KEYS, how))


def test_fan_out_join_adds_no_null_padded_rows_for_empty_salt_buckets(
    spark, no_broadcasts
):
    parent_df = create_keyed_df(spark, 10, "id", "parent")
    child_df = create_keyed_df(spark, 30_000, "7", "child").withColumn(
        "child", F.lit(1)
    )
    assert compute_count_and_checksum(
        fan_out_join(parent_df, child_df, JOIN_KEYS, "left")
    ) == compute_count_and_checksum(parent_df.join(child_df, JOIN_KEYS, "left"))


def test_fan_out_join_keeps_all_pairs_when_key_is_hot_on_both_sides(
    spark, no_broadcasts
):
    parent_df = create_keyed_df(spark, 3000, "1", "parent")
    child_df = create_keyed_df(spark, 3000, "1", "child")
    assert find_hot_keys(parent_df, JOIN_KEYS) is not None
    totals_df = fan_out_join(parent_df, child_df, JOIN_KEYS, "left").agg(
        F.count("*"), F.expr("sum(parent * child)")
    )
    assert tuple(totals_df.first()) == (3000**2, sum(range(3000)) ** 2)


def test_skewed_key_is_spread_across_partitions(spark, fixed_partitions):
    fact_df = create_keyed_df(spark, 300_000, "if(id % 3 = 0, 7, id % 5000)", "line")
    lookup_df = create_keyed_df(spark, 5000, "id", "label")
    assert get_max_partition_fraction(fact_df.join(lookup_df, JOIN_KEYS)) > 1 / 3
    assert (
        get_max_partition_fraction(lookup_join(fact_df, lookup_df, JOIN_KEYS)) < 1 / 8
    )
    assert (
        get_max_partition_fraction(fan_out_join(lookup_df, fact_df, JOIN_KEYS, "left"))
        < 1 / 8
    )


def test_finds_no_hot_keys_in_uniform_or_empty_input(spark, no_broadcasts):
    assert (
        find_hot_keys(create_keyed_df(spark, 100_000, "id % 500", "line"), JOIN_KEYS)
        is None
    )
    assert find_hot_keys(create_keyed_df(spark, 0, "id", "line"), JOIN_KEYS) is None


def test_lookup_is_broadcast_only_below_threshold(spark):
    fact_df = create_keyed_df(spark, 100_000, "id", "line")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" in get_physical_plan(
            lookup_join(fact_df, create_keyed_df(spark, 100, "id", "label"), JOIN_KEYS)
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(
                fact_df, create_keyed_df(spark, 10_000, "id", "label"), JOIN_KEYS
            )
        )


@pytest.mark.parametrize(
    "threshold", ["10m", "10k", "-1"], ids=["small history", "small batch", "neither"]
)
def test_anti_join_history_preserves_duplicate_unmatched_keys(spark, threshold):
    batch_df = create_keyed_df(spark, 20, "995 + id DIV 2", "line")
    history_df = create_keyed_df(spark, 50_000, "id % 1000", "old")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted_rows(
            anti_join_history(batch_df, history_df, JOIN_KEYS)
        ) == collect_sorted_rows(batch_df.filter("key >= 1000"))


def test_prefilters_only_when_table_is_large_and_batch_is_small(spark):
    table_df = create_keyed_df(spark, 50_000, "id", "label")
    batch_df = create_keyed_df(spark, 6, "id DIV 2", "line")
    assert prefilter_by_keys(table_df, batch_df, JOIN_KEYS) is table_df
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert collect_sorted_rows(
            prefilter_by_keys(table_df, batch_df, JOIN_KEYS)
        ) == [("AW", key, key) for key in range(3)]
        assert prefilter_by_keys(table_df, table_df, JOIN_KEYS) is table_df


def test_range_filter_is_per_company_and_pushed_down_to_scan(spark):
    history_df = materialize(
        spark.range(100).selectExpr(
            "explode(array('AW', 'NW', 'AC')) AS company", "id"
        ),
        "history",
    )
    batch_df = create_df(
        spark, [("AW", 10), ("AW", 12), ("NW", 90)], "company string, id long"
    )
    filtered_df = history_df.filter(build_range_filter(batch_df, "id", per=["company"]))
    assert collect_sorted_rows(filtered_df) == [
        ("AW", 10),
        ("AW", 11),
        ("AW", 12),
        ("NW", 90),
    ]
    assert "GreaterThanOrEqual(id,90)" in get_physical_plan(filtered_df)
    assert history_df.filter(build_range_filter(batch_df.limit(0), "id")).isEmpty()
