"""Approximate aggregations using mergeable sketches, which shuffle a bounded amount per task instead of raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.periods import report_period
from starloom.plans.reports.breakdowns import with_category

# 2**14 hashes per sketch: exact below that many customers, with a standard error of 0.8% above it.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_SKETCHES_PER_MERGE = 1000


def _merge_bucket() -> Column:
    """Return an extra grouping column for the first merge stage, so that no single task merges every sketch."""
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("_merge_group")


def estimate_customers_per_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the distinct customer count of each category, per year and all-time.

    A Theta sketch retains the smallest hashes it has seen, so row order and duplicates do not affect the estimate.
    The all-time sketch is the union of the yearly sketches.
    """
    lines = facts.filter("customer_id IS NOT NULL").select(
        "product_sk",
        "order_year",
        F.xxhash64("source", "customer_id").alias("customer"),
    )
    yearly_sketches = (
        with_category(lines, products)
        .filter("product_category IS NOT NULL")
        .groupBy("product_category", "order_year", _merge_bucket())
        .agg(
            F.count("*").alias("lines"),
            F.theta_sketch_agg("customer", _SKETCH_BITS).alias("sketch"),
        )
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    return (
        yearly_sketches.withColumn("period", report_period())
        .groupBy("product_category", "period")
        .agg(F.sum("lines").alias("line_count"), estimate.alias("customer_estimate"))
    )


def estimate_frequent_products(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every product on at least ``min_share`` of the lines, and none below ``0.6 * min_share``.

    A single scan builds a frequent-items sketch per company. Its count error is at most 3.5 * lines / counters,
    and it is sized to keep that error, as a fraction of the lines, within ``min_share / 5``.
    """
    max_error = min_share / 5
    sketches = (
        facts.filter("product_productid IS NOT NULL")
        .groupBy("source", _merge_bucket())
        .agg(
            F.count("*").alias("lines"),
            F.expr(
                f"approx_top_k_accumulate(product_productid, {math.ceil(3.5 / max_error)}) AS sketch"
            ),
        )
    )
    per_company = sketches.groupBy("source").agg(
        F.sum("lines").alias("lines"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch), {math.ceil(2 / min_share)}) AS leaders"
        ),
    )
    return (
        per_company.selectExpr(
            "collect_list((source, leaders)) AS companies", "sum(lines) AS total_lines"
        )
        .selectExpr("inline(companies)", "total_lines")
        .selectExpr(
            "source",
            "inline(leaders) AS (product_productid, line_estimate)",
            "total_lines",
        )
        .filter(F.expr("line_estimate / total_lines") >= min_share - max_error)
    )


def estimate_quantiles(
    customers: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles of each feature. Estimates are observed values, not interpolated."""
    probabilities = [percentile / 100 for percentile in percentiles]
    # These sketches can only be merged in a single stage, so coalesce to cap their number instead.
    quantiles = customers.coalesce(_SKETCHES_PER_MERGE).agg(
        F.count("*").alias("customer_count"),
        *(
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias(name)
            for name in features
        ),
    )
    per_feature = quantiles.unpivot(
        "customer_count", list(features), "feature", "estimates"
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "estimate")
    return per_feature.select("feature", by_percentile, "customer_count").select(
        "feature", "percentile", "customer_count", "estimate"
    )
