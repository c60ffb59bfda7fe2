"""Integrity checks on the stored star schema, covering constraints that a database would enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import (
    NULL_SAFE_KEY,
    lookup_join,
    null_safe_key,
    materialize_for_join,
)
from starloom.plans.load.dimensions import PRODUCTS
from starloom.sources.scratch import materialize

# Maps each check to its failure condition. key_fault indicates why the row's product_sk is invalid.
FACT_CHECKS = {
    "missing_product_key": "product_productid IS NOT NULL AND product_sk IS NULL",
    "missing_customer_key": "customer_id IS NOT NULL AND customer_sk IS NULL",
    "missing_employee_key": "employee_employeeid IS NOT NULL AND employee_sk IS NULL",
    "unknown_product_key": "key_fault = 'unknown'",
    "wrong_product_key": "key_fault = 'wrong'",
    "shipped_before_ordered": "shipping_date < order_date",
}
PRODUCT_CHECKS = {"repeated_product": "product_sk > lowest_sk"}

ID_COLUMNS = {
    "order": "order_id",
    "product": "product_productid",
    "customer": "customer_id",
}
_PRODUCT_REFERENCE_COLUMNS = ("product_sk", "source", "product_productid")


def _find_failed_checks(
    df: DataFrame, key_column: str, checks: dict[str, str]
) -> DataFrame:
    failed_check = F.explode(
        F.array(
            *(F.when(F.expr(condition), name) for name, condition in checks.items())
        )
    )
    return df.select(
        failed_check.alias("check_name"), F.col(key_column).alias("row_key")
    ).filter("check_name IS NOT NULL")


def _find_invalid_product_keys(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct product references whose key is missing from the dimension (``unknown``) or mismatched (``wrong``)."""
    references = (
        facts.filter("product_sk IS NOT NULL")
        .select(*_PRODUCT_REFERENCE_COLUMNS)
        .distinct()
    )
    dimension_keys = products.selectExpr(
        "product_sk", "product_source AS key_source", "product_productid AS key_id"
    )
    joined = lookup_join(
        materialize_for_join(references, dimension_keys), dimension_keys, ["product_sk"]
    )
    invalid_references = joined.filter(
        "NOT (key_source <=> source AND key_id <=> product_productid)"
    )
    return invalid_references.select(
        null_safe_key(*_PRODUCT_REFERENCE_COLUMNS),
        F.expr("if(key_source IS NULL, 'unknown', 'wrong') AS key_fault"),
    )


def find_constraint_failures(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per violation, with ``check_name`` and the failing row's surrogate key as ``row_key``.

    Product keys are validated once per distinct reference. As long as few are invalid, the facts need no shuffle.
    """
    lines = facts.drop("order_id", "product_quantity", "product_listprice").select(
        "*", null_safe_key(*_PRODUCT_REFERENCE_COLUMNS)
    )
    invalid_keys = materialize(
        _find_invalid_product_keys(facts, products), "key-faults"
    )
    fact_failures = _find_failed_checks(
        lookup_join(lines, invalid_keys, [NULL_SAFE_KEY]),
        "order_details_sk",
        FACT_CHECKS,
    )

    product_keys = products.selectExpr(
        "product_sk", "product_source AS source", "product_productid"
    )
    min_keys = PRODUCTS.key_lookup(products).withColumnRenamed(
        "product_sk", "lowest_sk"
    )
    product_failures = _find_failed_checks(
        lookup_join(product_keys, min_keys, ["product_productid", "source"]),
        "product_sk",
        PRODUCT_CHECKS,
    )
    return fact_failures.union(product_failures)


def summarize_constraints(
    facts: DataFrame, products: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return the number of checked and failed rows per check, including checks with no failures."""

    def count_checked_rows(df: DataFrame, checks: dict[str, str]) -> DataFrame:
        row_count = df.agg(F.count("*").alias("checked_rows"))
        return row_count.select(
            F.explode(F.lit(list(checks))).alias("check_name"), "checked_rows"
        )

    checked_counts = count_checked_rows(facts, FACT_CHECKS).union(
        count_checked_rows(products, PRODUCT_CHECKS)
    )
    summary = checked_counts.join(
        failures.groupBy("check_name").count(), "check_name", "left"
    )
    return summary.selectExpr(
        "check_name", "checked_rows", "coalesce(count, 0) AS failed_rows"
    )


def find_shared_ids(facts: DataFrame) -> DataFrame:
    """Return the ids of each ``kind`` used by more than one company, with those companies and the total line count."""
    companies = sorted(
        company for (company,) in facts.select("source").distinct().collect()
    )
    # There are only a few companies, and one count for each keeps the aggregation buffer fixed-width, which is faster.
    sources = F.array_compact(
        F.array(
            *(
                F.when(F.count_if(facts.source == company) > 0, company)
                for company in companies
            )
        )
    )

    def find_shared_ids_for_kind(kind: str) -> DataFrame:
        by_id = facts.groupBy(F.col(ID_COLUMNS[kind]).alias("id"))
        id_usage = by_id.agg(sources.alias("users"), F.count("*").alias("lines"))
        return id_usage.filter("id IS NOT NULL AND size(users) > 1").select(
            F.lit(kind).alias("kind"),
            F.col("id").cast("string").alias("shared_id"),
            F.array_join("users", ",").alias("sources"),
            F.col("lines").alias("line_count"),
        )

    return reduce(DataFrame.union, map(find_shared_ids_for_kind, ID_COLUMNS))
