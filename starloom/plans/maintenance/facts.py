"""Find and apply corrections to the order line fact table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.text import parse_clock_date
from starloom.operators.joins import (
    KeySample,
    fits_broadcast,
    build_range_filter,
    lookup_join,
    materialize_if_large,
)
from starloom.plans.load.dimensions import DIMENSIONS
from starloom.sources.scratch import materialize
from starloom.sources.stored_table import StoredTable

# Every change set includes these columns, which locate the fact rows to update.
FACT_LOCATOR_COLUMNS = ["order_details_sk", "folder"]


def find_shipping_date_changes(
    facts_df: DataFrame, headers_df: DataFrame, ac_items_df: DataFrame
) -> DataFrame:
    """Return the facts whose extracted ``shipping_date`` differs from the stored ``old_shipping_date``.

    AW and NW ship whole orders. AC ships each product of an order separately, and its latest parseable date is used.
    A missing or unparseable date never overwrites a stored one.
    """
    orders_df = headers_df.filter("source <> 'AC'")
    items_df = ac_items_df.selectExpr(
        "'AC' AS source", "id AS order_id", "prod_id AS shipment", "ship_date"
    )
    # Order-level shipments use a placeholder product id of 0, so a single join handles both granularities.
    order_dates_df = orders_df.selectExpr(
        "source", "order_id", "0L AS shipment", "date(ship_date) AS shipping_date"
    )
    product_dates_df = items_df.groupBy("order_id", "source", "shipment").agg(
        F.max(parse_clock_date("ship_date")).alias("shipping_date")
    )
    order_keys_df = orders_df.select("source", "order_id").union(
        items_df.select("source", "order_id")
    )
    stored_df = facts_df.filter(
        build_range_filter(order_keys_df, "order_id", per=["source"])
    ).selectExpr(
        *FACT_LOCATOR_COLUMNS,
        "source",
        "order_id",
        "if(source = 'AC', product_productid, 0) AS shipment",
        "shipping_date AS old_shipping_date",
    )
    shipments_df = order_dates_df.unionByName(product_dates_df).filter(
        "shipping_date IS NOT NULL"
    )
    matched_df = lookup_join(
        stored_df, shipments_df, ["order_id", "source", "shipment"], "inner"
    )
    return matched_df.filter("shipping_date IS DISTINCT FROM old_shipping_date").drop(
        "shipment"
    )


def find_key_repairs(
    facts_df: DataFrame, dimension_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the facts with a natural id but no valid surrogate key in one of ``dimension_dfs``, with corrected keys.

    A key is null if its id is still not in the dimension. ``<table>_repaired`` flags a resolved key, and
    ``is_changed`` flags a row that differs from the stored one. The small set of stale keys is computed first, so
    only the affected facts are shuffled.
    """
    dimensions = {name: DIMENSIONS[name] for name in dimension_dfs}
    key_columns = [
        column
        for dimension in dimensions.values()
        for column in (dimension.id, dimension.surrogate_key)
    ]
    flagged_df = facts_df.select(*FACT_LOCATOR_COLUMNS, "source", *key_columns)
    key_sample = KeySample(facts_df.select(*key_columns))
    for name, dimension in dimensions.items():
        key = dimension.surrogate_key
        stale_keys_df = (
            facts_df.select(key)
            .dropna()
            .distinct()
            .join(dimension_dfs[name], key, "left_anti")
        )
        stale_keys_df = materialize_if_large(
            stale_keys_df.withColumn("is_stale", F.lit(True)), "stale-keys"
        )
        is_broken = F.isnotnull(dimension.id) & (
            F.isnull(key) | F.isnotnull("is_stale")
        )
        flagged_df = lookup_join(flagged_df, stale_keys_df, [key], probe=key_sample)
        flagged_df = flagged_df.withColumn(f"{name}_broken", is_broken).drop("is_stale")

    broken_df = materialize(
        flagged_df.filter(" OR ".join(f"{name}_broken" for name in dimension_dfs)),
        "broken-keys",
    )
    repairs_df = broken_df.withColumn("is_changed", F.lit(False))
    for name, dimension in dimensions.items():
        key = dimension.surrogate_key
        is_broken = F.col(f"{name}_broken")
        lookup_df = dimension.key_lookup(dimension_dfs[name]).withColumnRenamed(
            key, "found"
        )
        repair_columns = {
            "is_changed": F.col("is_changed")
            | is_broken & ~F.col(key).eqNullSafe(F.col("found")),
            f"{name}_repaired": is_broken & F.isnotnull("found"),
            key: F.when(is_broken, F.col("found")).otherwise(F.col(key)),
        }
        joined_df = lookup_join(
            repairs_df, lookup_df, [dimension.id, "source"], probe=broken_df
        )
        repairs_df = joined_df.withColumns(repair_columns).drop("found")
    return repairs_df


def update_facts(
    fact_table: StoredTable, changes_df: DataFrame, columns: Sequence[str]
) -> None:
    """Update ``columns`` of the matching facts with the values in ``changes_df``, in a single commit.

    Only folders that contain a changed row are rewritten; each holds the open or settled lines of one load and year.
    If the changes are too large to broadcast, only rows within the range of the changed keys are shuffled.
    """
    key = "order_details_sk"
    folders, min_key, max_key = changes_df.agg(
        F.collect_set("folder"), F.min(key), F.max(key)
    ).first()
    # Wrap the values in a struct to distinguish an update to null from an unmatched row.
    updates_df = changes_df.select(key, F.struct(*columns).alias("change"))

    def apply_updates(df: DataFrame) -> DataFrame:
        is_candidate = (
            F.lit(True)
            if fits_broadcast(updates_df)
            else F.col(key).between(min_key, max_key)
        )
        joined_df = df.filter(is_candidate).join(updates_df, key, "left")
        updated_columns = {
            column: F.expr(f"if(change IS NULL, {column}, change.{column})")
            for column in columns
        }
        return (
            joined_df.withColumns(updated_columns)
            .drop("change")
            .unionByName(df.filter(~is_candidate))
        )

    if folders:
        fact_table.rewrite(set(folders), apply_updates)


def deduplicate_facts(facts_df: DataFrame) -> DataFrame:
    """Deduplicate facts that differ only in surrogate keys, keeping the first loaded and counting ``removed_copies``."""
    dimension_keys = [dimension.surrogate_key for dimension in DIMENSIONS.values()]
    return facts_df.groupBy(*schemas.ORDER_LINE.names, "order_year").agg(
        F.min("order_details_sk").alias("order_details_sk"),
        *(F.min_by(key, "order_details_sk").alias(key) for key in dimension_keys),
        F.expr("count(*) - 1 AS removed_copies"),
    )
