from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.functions.categories import category_code
from starloom.functions.id_sets import id_block, id_set
from starloom.functions.measures import sales_totals, exact_sum
from starloom.functions.periods import season
from starloom.functions.sampling import HashSampler
from tests.support import collect_sorted_rows, create_df


def test_season_starts_in_december_and_maps_null_to_autumn(spark):
    dates_df = create_df(
        spark,
        [(date(2021, month, 1),) for month in range(1, 13)] + [(None,)],
        "day date",
    )
    assert [code for (code,) in dates_df.select(season("day")).collect()] == [
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        1,
        4,
    ]


def test_category_code_requires_exact_match(spark):
    expected = {
        "Clothes": 1,
        "Clothing": 1,
        "Components": 12,
        "clothes": None,
        "Bikes ": None,
        "": None,
        None: None,
    }
    categories_df = create_df(spark, [(name,) for name in expected], "name string")
    assert (
        dict(categories_df.select("name", category_code(categories_df.name)).collect())
        == expected
    )


def test_sales_totals_sum_all_null_values_to_zero(spark):
    lines_df = create_df(
        spark, [(None, None)], "product_quantity int, product_listprice decimal(19,4)"
    )
    assert collect_sorted_rows(lines_df.agg(*sales_totals())) == [(1, 0, 0)]


def test_exact_sum_handles_bigint_overflow(spark):
    groups = {
        1: [2**63 - 1] * 3,
        2: [-(2**63), -(2**63), 2**42 + 2**21 + 1],
        3: [-1, None],
        4: [None],
    }
    df = create_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key int, value long",
    )
    sums = dict(df.groupBy("key").agg(exact_sum("value")).collect())
    assert sums == {1: sum(groups[1]), 2: sum(groups[2]), 3: -1, 4: None}


def test_id_bitmap_counts_distinct_ids(spark):
    ids = [*range(-70, 200), *range(100), 2**63 - 1, -(2**63), 10**12]
    bitmaps_df = (
        create_df(spark, [(value,) for value in ids], "id long")
        .groupBy(id_block("id"))
        .agg(id_set("id"))
    )
    assert collect_sorted_rows(
        bitmaps_df.agg(F.sum(F.bit_count("id_set")), F.count("*"))
    ) == [(len(set(ids)), 9)]


def test_hash_samples_match_their_fractions_and_are_independent(spark):
    in_first = HashSampler(0.15, seed=404).holds("id")
    in_second = HashSampler(0.20, seed=42).holds("id")
    fractions = (
        spark.range(200_000)
        .agg(
            *(
                F.avg(flag.cast("int"))
                for flag in (in_first, in_second, in_first & in_second)
            )
        )
        .first()
    )
    assert tuple(fractions) == pytest.approx((0.15, 0.20, 0.03), abs=0.003)


def test_hash_sample_membership_is_independent_of_other_rows(spark):
    is_sampled = HashSampler(0.5, seed=1).holds("id")
    small_df = spark.range(100, numPartitions=1).filter(is_sampled)
    large_df = spark.range(-500, 500, numPartitions=7).filter(is_sampled)
    assert collect_sorted_rows(small_df) == collect_sorted_rows(
        large_df.filter("id BETWEEN 0 AND 99")
    )
