"""Upserts and deduplication for dimension tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.operators.joins import KeySample, lookup_join
from starloom.plans.load.dimensions import DIMENSIONS, Dimension
from starloom.plans.maintenance.facts import FACT_LOCATOR_COLUMNS, update_facts
from starloom.sources.scratch import materialize
from starloom.sources.stored_table import StoredTable
from starloom.sources.warehouse import Warehouse

_SURROGATE_KEYS = [dimension.surrogate_key for dimension in DIMENSIONS.values()]


def upsert_dimension(
    dimension: Dimension, table: StoredTable, incoming_df: DataFrame
) -> DataFrame:
    """Return the dimension merged with ``incoming_df`` (one row per natural key), with an ``action`` column.

    Matched rows keep their surrogate key, take the incoming values and are marked ``updated`` or ``unchanged``.
    Unmatched stored rows are ``kept``, since facts may still reference them. Unmatched incoming rows are ``inserted``.
    """
    attributes = F.struct(*dimension.attributes)
    key_columns = [dimension.surrogate_key, *dimension.natural_key]
    joined_df = lookup_join(
        table.read().select(*key_columns, attributes.alias("old")),
        incoming_df.select(*dimension.natural_key, attributes.alias("new")),
        dimension.natural_key,
    )
    current_df = joined_df.selectExpr(
        *key_columns,
        "coalesce(new, old) AS current",
        "CASE WHEN new IS NULL THEN 'kept' WHEN new = old THEN 'unchanged' ELSE 'updated' END AS action",
    )
    new_df, _ = dimension.keyed_if_unseen(incoming_df, table)
    inserted_df = new_df.withColumn("action", F.lit("inserted"))
    merged_df = current_df.select(*key_columns, "current.*", "action").unionByName(
        inserted_df
    )
    return merged_df.select(*dimension.schema.names, "action")


def deduplicate_dimensions(warehouse: Warehouse) -> DataFrame:
    """Deduplicate every dimension by natural key, keeping the lowest surrogate key, and report the removed rows.

    Facts are remapped to the retained rows first, so an interrupted run leaves no dangling foreign keys.
    """
    spark = warehouse.spark
    fact_table = warehouse.order_details
    duplicates = map_concurrently(
        spark,
        lambda name: _find_duplicate_rows(DIMENSIONS[name], warehouse.tables[name]),
        DIMENSIONS,
    )
    remapped_df = materialize(
        _remap_fact_keys(fact_table.read_with_folders(), duplicates), "moved-facts"
    )
    update_facts(fact_table, remapped_df, _SURROGATE_KEYS)

    def remove_duplicates(name: str) -> DataFrame:
        key = DIMENSIONS[name].surrogate_key
        duplicates_df = duplicates[name]
        folders = {
            folder for (folder,) in duplicates_df.select("folder").distinct().collect()
        }
        if folders:
            removed_keys_df = duplicates_df.select(F.col("removed_sk").alias(key))
            warehouse.tables[name].rewrite(
                folders, lambda df: df.join(removed_keys_df, key, "left_anti")
            )
        moved_counts_df = remapped_df.groupBy(
            F.col(f"old_{key}").alias("removed_sk")
        ).agg(F.count("*").alias("moved_facts"))
        kept_counts_df = (
            fact_table.read()
            .groupBy(F.col(key).alias("kept_sk"))
            .agg(F.count("*").alias("kept_facts"))
        )
        report_df = (
            lookup_join(duplicates_df, kept_counts_df, ["kept_sk"])
            .join(moved_counts_df, "removed_sk", "left")
            .fillna(0)
        )
        report_columns = (
            "removed_sk",
            "kept_sk",
            "source",
            "natural_id",
            "moved_facts",
            "kept_facts",
        )
        return report_df.select(F.lit(name).alias("table_name"), *report_columns)

    return reduce(
        DataFrame.union, map_concurrently(spark, remove_duplicates, DIMENSIONS).values()
    )


def _find_duplicate_rows(dimension: Dimension, table: StoredTable) -> DataFrame:
    """Map each duplicate's surrogate key (``removed_sk``) to the lowest one for its natural key (``kept_sk``)."""
    key = dimension.surrogate_key
    natural_key = dimension.natural_key
    keys_df = table.read_with_folders().select(key, *natural_key, "folder")
    groups_df = keys_df.groupBy(*natural_key).agg(
        F.min(key).alias("kept_sk"), F.count("*").alias("rows")
    )
    duplicates_df = lookup_join(
        keys_df, groups_df.filter("rows > 1"), natural_key, "inner"
    ).filter(f"{key} > kept_sk")
    natural_key_exprs = (
        f"{dimension.source} AS source",
        f"string({dimension.id}) AS natural_id",
    )
    return materialize(
        duplicates_df.selectExpr(
            f"{key} AS removed_sk", "kept_sk", *natural_key_exprs, "folder"
        ),
        "repeated-rows",
    )


def _remap_fact_keys(
    facts_df: DataFrame, duplicates: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the facts that reference a duplicate, with remapped keys and the original keys in ``old_`` columns."""
    remapped_df = facts_df.select(*FACT_LOCATOR_COLUMNS, *_SURROGATE_KEYS)
    key_sample = KeySample(facts_df.select(*_SURROGATE_KEYS))
    for name, duplicates_df in duplicates.items():
        key = DIMENSIONS[name].surrogate_key
        remapped_df = lookup_join(
            remapped_df,
            duplicates_df.selectExpr(f"removed_sk AS {key}", "kept_sk"),
            [key],
            probe=key_sample,
        )
        remapped_df = remapped_df.withColumns(
            {f"old_{key}": F.col(key), key: F.coalesce("kept_sk", key)}
        ).drop("kept_sk")
    return remapped_df.filter(
        " OR ".join(f"{key} != old_{key}" for key in _SURROGATE_KEYS)
    )
