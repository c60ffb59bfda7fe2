"""Shared logic for the product, customer and employee dimensions, which have one row per source and id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.operators.joins import KeySample, lookup_join, prefilter_by_keys
from starloom.operators.numbering import (
    add_row_numbers_with_count,
    add_row_numbers,
    sort_key_by_values,
)
from starloom.operators.ranking import asc_nulls_last, first_row_per_key
from starloom.sources.stored_table import StoredTable


@dataclass(frozen=True)
class Dimension:
    """A dimension table keyed by ``surrogate_key``, with a natural key made of ``source`` and ``id``.

    The fact table uses the same column names for ``id`` and ``surrogate_key``. New surrogate keys are assigned
    by source, following ``source_order``, and then by id.
    """

    schema: StructType
    surrogate_key: str
    source: str
    id: str
    source_order: tuple[str, ...]

    @property
    def natural_key(self) -> list[str]:
        """The columns that identify a row in the source systems."""
        return [self.id, self.source]

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, in schema order."""
        return [
            name
            for name in self.schema.names
            if name not in (self.surrogate_key, *self.natural_key)
        ]

    def one_per_key(self, df: DataFrame) -> DataFrame:
        """Deduplicate by natural key, keeping the first row in attribute sort order so the result is deterministic."""
        selected_df = df.select(*self.natural_key, *self.attributes)
        return first_row_per_key(
            selected_df, self.natural_key, asc_nulls_last(*self.attributes)
        )

    @property
    def _key_order(self) -> list[Column | str]:
        return [sort_key_by_values(self.source_order, self.source), self.id]

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Assign consecutive surrogate keys starting at 1. ``df`` must be unique by natural key."""
        return add_row_numbers(df, self._key_order, self.surrogate_key)

    def keyed_if_unseen(
        self, incoming_df: DataFrame, table: StoredTable
    ) -> tuple[DataFrame, int]:
        """Return the rows not yet in ``table``, with surrogate keys assigned, and their count.

        Keys continue from the table's highest key. ``incoming_df`` must be unique by natural key.
        """
        if table.exists():
            incoming_df = incoming_df.join(
                table.read().select(*self.natural_key).distinct(),
                self.natural_key,
                "left_anti",
            )
        return add_row_numbers_with_count(
            incoming_df, self._key_order, self.surrogate_key, table.next_key()
        )

    def key_lookup(self, dimension_df: DataFrame) -> DataFrame:
        """Map each ``source`` and id to its surrogate key, using the lowest if the natural key is duplicated."""
        by_natural_key = dimension_df.groupBy(
            self.id, F.col(self.source).alias("source")
        )
        return by_natural_key.agg(F.min(self.surrogate_key).alias(self.surrogate_key))


PRODUCTS = Dimension(
    schemas.PRODUCT,
    "product_sk",
    "product_source",
    "product_productid",
    ("AW", "NW", "AC"),
)
CUSTOMERS = Dimension(
    schemas.CUSTOMER,
    "customer_sk",
    "customer_source",
    "customer_id",
    ("NW", "AC", "AW"),
)
EMPLOYEES = Dimension(
    schemas.EMPLOYEE,
    "employee_sk",
    "employee_source",
    "employee_employeeid",
    ("NW", "AW", "AC"),
)
DIMENSIONS = {"product": PRODUCTS, "customer": CUSTOMERS, "employee": EMPLOYEES}


def with_dimension_keys(
    lines_df: DataFrame,
    dimension_dfs: dict[str, DataFrame],
    key_sample: KeySample | None = None,
) -> DataFrame:
    """Add the three dimension surrogate keys to order lines, joining on source and id.

    ``dimension_dfs`` maps table names to dimension rows. A key is null if its id has no match or its table is
    missing; no line is dropped or duplicated. Pass ``key_sample`` for hot key detection if ``lines_df`` is
    expensive to compute.
    """
    id_columns = ["source", *(dimension.id for dimension in DIMENSIONS.values())]
    keyed_df = lines_df
    key_sample = key_sample or KeySample(lines_df.select(*id_columns))
    for name, dimension in DIMENSIONS.items():
        if name in dimension_dfs:
            join_keys = [dimension.id, "source"]
            lookup_df = prefilter_by_keys(
                dimension.key_lookup(dimension_dfs[name]), lines_df, join_keys
            )
            keyed_df = lookup_join(keyed_df, lookup_df, join_keys, probe=key_sample)
        else:
            keyed_df = keyed_df.withColumn(
                dimension.surrogate_key, F.lit(None).cast("bigint")
            )
    return keyed_df
