"""Conform employee records from the three sources.

NW provides an employee's city and country. AC provides a city and a state, and AW links to addresses with a state.
For AC and AW, the country is looked up from the state, and employees without a known state are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import format_day_first, empty_to_null, parse_any_date
from starloom.operators.joins import fan_out_join, lookup_join
from starloom.operators.numbering import add_row_numbers, sort_key_by_values
from starloom.operators.ranking import asc_nulls_last, min_per_key_with_count
from starloom.operators.validation import ColumnCheck, validate
from starloom.plans.load.codes import build_state_country_lookup
from starloom.plans.load.dimensions import EMPLOYEES

_TEXT_COLUMNS = ("title", "gender", "city", "region", "country")
_CHECKS = (
    ColumnCheck("hire_date", "employee_hiredate", required=True),
    ColumnCheck("birth_date", "employee_birthdate", required=True),
)


def _resolve_aw_locations(entities: DataFrame, codes: DataFrame) -> DataFrame:
    addresses_df = entities.filter("kind = 'address'").selectExpr(
        "entity_id AS employee_id", "city", "state_code"
    )
    locations_df = lookup_join(
        addresses_df, build_state_country_lookup(codes, "AW"), ["state_code"], "inner"
    )
    return locations_df.select(
        "employee_id",
        empty_to_null("city").alias("city"),
        empty_to_null("country").alias("country"),
    )


def _merge_employees(
    employees: DataFrame,
    aw_locations_df: DataFrame,
    codes: DataFrame,
    join: Callable[..., DataFrame] = fan_out_join,
) -> DataFrame:
    """Union the employees from all sources, with resolved locations and parsed dates.

    AW employees appear once per matching row in ``aw_locations_df``.
    """
    aw_df = join(
        employees.filter("source = 'AW'").drop("city", "country"),
        aw_locations_df,
        ["employee_id"],
        "inner",
    )
    ac_states_df = build_state_country_lookup(codes, "AC")
    ac_df = lookup_join(
        employees.filter("source = 'AC'").drop("country"),
        ac_states_df,
        ["state_code"],
        "inner",
    )
    merged_df = (
        employees.filter("source = 'NW'")
        .unionByName(ac_df)
        .unionByName(aw_df, allowMissingColumns=True)
    )
    return merged_df.withColumns(
        {
            "employee_hiredate": parse_any_date("hire_date"),
            "employee_birthdate": parse_any_date("birth_date"),
        }
    )


def employee_candidates(
    employees: DataFrame, entities: DataFrame, codes: DataFrame
) -> DataFrame:
    """Build one candidate per employee row with a resolved location.

    Hire and birth dates are required, and empty strings become null. Only an AW employee's first address in sort
    order can be loaded, so the addresses are collapsed to that one and counted in ``copies``.
    """
    locations_df = min_per_key_with_count(
        _resolve_aw_locations(entities, codes),
        "employee_id",
        ["city", "country"],
        F.count("*").alias("addresses"),
    )
    merged_df = _merge_employees(employees, locations_df, codes, join=lookup_join)
    return validate(merged_df, _CHECKS, original=employees.columns).select(
        F.col("source").alias("employee_source"),
        F.col("employee_id").alias("employee_employeeid"),
        *(empty_to_null(name).alias(f"employee_{name}") for name in _TEXT_COLUMNS),
        "employee_hiredate",
        "employee_birthdate",
        F.expr("coalesce(addresses, 1) AS copies"),
        "fault",
        "original",
    )


def build_numbered_employees(
    employees: DataFrame, entities: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the merged, unvalidated employees, numbered from 0, with both dates as day-first and ISO strings."""
    sort_columns = ["employee_id", "employee_hiredate", "employee_birthdate"]
    merged_df = _merge_employees(
        employees, _resolve_aw_locations(entities, codes), codes
    ).select("source", *sort_columns)
    numbered_df = add_row_numbers(
        merged_df,
        [
            sort_key_by_values(EMPLOYEES.source_order, "source"),
            *asc_nulls_last(*sort_columns),
        ],
        "row_id",
        start=0,
    )
    return numbered_df.select(
        "row_id",
        "source",
        "employee_id",
        format_day_first("employee_hiredate").alias("hire_day_first"),
        format_day_first("employee_birthdate").alias("birth_day_first"),
        F.expr("string(employee_hiredate) AS hire_iso"),
        F.expr("string(employee_birthdate) AS birth_iso"),
    )
