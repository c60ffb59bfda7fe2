from pyspark.sql import functions as F
from starloom.operators.numbering import add_row_numbers, sort_key_by_values
from starloom.operators.ranking import (
    asc_nulls_last,
    first_row_per_key,
    min_per_key_with_count,
    top_n_per_group,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_df,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_ordered_and_contiguous_across_partitions(spark):
    df = spark.range(5000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 40, pmod(hash(id), 100)) AS value"
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = add_row_numbers(df, [F.desc("value")], "number", start=2**40)
    assert len(numbered_df.inputFiles()) > 4
    sorted_rows = sorted(numbered_df.select("number", "value").collect())
    assert [row.number for row in sorted_rows] == list(range(2**40, 2**40 + 5000))
    assert [row.value for row in sorted_rows] == sorted(
        (value for (value,) in df.collect()), reverse=True
    )


def test_row_numbers_follow_custom_sort_order(spark):
    df = create_df(spark, [("AC",), ("AW",), ("NW",)], "source string")
    numbered_df = add_row_numbers(
        df, [sort_key_by_values(["NW", "AC", "AW"], "source")], "number"
    )
    assert dict(numbered_df.collect()) == {"NW": 1, "AC": 2, "AW": 3}


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS parity", "id")
    top_df = top_n_per_group(df, ["parity"], [F.desc("id")], 2)
    assert "2, Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])


def test_first_row_per_key_sorts_nulls_last(spark):
    df = create_df(
        spark,
        [(1, None), (1, "b"), (1, "b"), (1, "c"), (2, None)],
        "key int, value string",
    )
    assert_same_rows(
        first_row_per_key(df, ["key"], asc_nulls_last("value")), [(1, "b"), (2, None)]
    )
    assert_same_rows(
        first_row_per_key(df, ["key"], asc_nulls_last("value"), with_ties=True),
        [(1, "b"), (1, "b"), (2, None)],
    )


def test_min_per_key_takes_all_columns_from_same_row(spark):
    rows = [(1, None, "a"), (1, "b", None), (1, "b", "z"), (1, "c", "a")]
    df = create_df(spark, rows, "key int, x string, y string")
    assert collect_sorted_rows(
        min_per_key_with_count(df, "key", ["x", "y"], F.count("*").alias("rows"))
    ) == [(1, 4, "b", "z")]
