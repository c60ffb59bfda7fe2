"""Conform the three customer sources to the customer dimension schema.

NW and AC store customer details on the customer row. An AW customer has only foreign keys to a store and a person.
Its company name comes from the store, and its phone and address from its *contact*: the person, falling back to the
store's salesperson. Addresses are joined through the phone records, so a contact without a phone has no address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import (
    KeySample,
    fan_out_join,
    lookup_join,
    materialize_for_join,
)
from starloom.operators.ranking import min_per_key_with_count
from starloom.operators.validation import mark_all_valid

_ADDRESS_COLUMNS = ["address", "city", "zip"]
_DETAIL_COLUMNS = ["company_name", *_ADDRESS_COLUMNS, "phone"]


def _select_aw_customers(customers: DataFrame) -> DataFrame:
    return customers.filter("source = 'AW'").select(
        "source", "customer_id", "store_id", "person_id"
    )


def _select_stores(entities: DataFrame) -> DataFrame:
    stores_df = entities.filter("kind = 'store'")
    return stores_df.selectExpr(
        "entity_id AS store_id", "store_name AS company_name", "sales_person_id"
    )


def _select_phones(entities: DataFrame) -> DataFrame:
    return entities.filter("kind = 'phone'").selectExpr(
        "entity_id AS contact_id", "phone"
    )


def _select_addresses(entities: DataFrame) -> DataFrame:
    return entities.filter("kind = 'address'").selectExpr(
        "entity_id AS contact_id", *_ADDRESS_COLUMNS
    )


def build_contact_rows(customers: DataFrame, entities: DataFrame) -> DataFrame:
    """Return every store, phone and address combination for each AW customer, with nulls where there is no match."""
    with_store_df = fan_out_join(
        _select_aw_customers(customers), _select_stores(entities), ["store_id"], "left"
    ).selectExpr(
        "customer_id",
        "company_name",
        "coalesce(person_id, sales_person_id) AS contact_id",
    )
    phones_df = _select_phones(entities).withColumn("phone_owner", F.col("contact_id"))
    with_phone_df = fan_out_join(
        materialize_for_join(with_store_df, phones_df),
        phones_df,
        ["contact_id"],
        "left",
    )
    addresses_df = _select_addresses(entities).withColumnRenamed(
        "contact_id", "phone_owner"
    )
    with_address_df = fan_out_join(
        materialize_for_join(with_phone_df, addresses_df),
        addresses_df,
        ["phone_owner"],
        "left",
    )
    return with_address_df.select(
        "customer_id", "company_name", "contact_id", "phone", *_ADDRESS_COLUMNS
    )


def _deduplicate_contact_rows(customers: DataFrame, entities: DataFrame) -> DataFrame:
    """For each AW customer row, return its minimum :func:`build_contact_rows` row and the row count as ``copies``.

    The load keeps only that row. Pre-aggregating each table to one row per join key makes every join a many-to-one
    lookup, regardless of how many stores, phones and addresses share an id.
    """
    row_count = F.count("*")
    phones_df = min_per_key_with_count(
        _select_phones(entities), "contact_id", ["phone"], row_count.alias("phones")
    )
    addresses_df = min_per_key_with_count(
        _select_addresses(entities),
        "contact_id",
        _ADDRESS_COLUMNS,
        row_count.alias("addresses"),
    )
    contacts_df = phones_df.join(addresses_df, "contact_id", "left").selectExpr(
        "contact_id",
        *_ADDRESS_COLUMNS,
        "phone",
        "phones * coalesce(addresses, 1) AS combinations",
    )
    stores_df = _select_stores(entities).withColumnRenamed(
        "sales_person_id", "contact_id"
    )
    aw_df = _select_aw_customers(customers).withColumnRenamed("person_id", "contact_id")
    key_sample = KeySample(aw_df.select("store_id", "contact_id"))

    person_customers_df = aw_df.filter("contact_id IS NOT NULL")
    store_names_df = min_per_key_with_count(
        stores_df, "store_id", ["company_name"], row_count.alias("stores")
    )
    with_store_df = lookup_join(
        person_customers_df, store_names_df, ["store_id"], probe=key_sample
    )
    by_person_df = lookup_join(
        with_store_df, contacts_df, ["contact_id"], probe=key_sample
    )

    store_contacts_df = lookup_join(stores_df, contacts_df, ["contact_id"])
    store_details_df = min_per_key_with_count(
        store_contacts_df,
        "store_id",
        _DETAIL_COLUMNS,
        F.expr("sum(coalesce(combinations, 1)) AS combinations"),
    )
    by_store_df = lookup_join(
        aw_df.filter("contact_id IS NULL"),
        store_details_df,
        ["store_id"],
        probe=key_sample,
    )

    columns = ["source", "customer_id", *_DETAIL_COLUMNS]
    return by_person_df.selectExpr(
        *columns, "coalesce(stores, 1) * coalesce(combinations, 1) AS copies"
    ).unionByName(
        by_store_df.selectExpr(*columns, "coalesce(combinations, 1) AS copies")
    )


def customer_candidates(customers: DataFrame, entities: DataFrame) -> DataFrame:
    """Build one candidate per customer row. Strings are loaded without parsing, so no row is rejected."""
    nw_ac_df = customers.filter("source IN ('NW', 'AC')").selectExpr(
        "source", "customer_id", *_DETAIL_COLUMNS, "1L AS copies"
    )
    combined_df = nw_ac_df.unionByName(_deduplicate_contact_rows(customers, entities))
    return mark_all_valid(
        combined_df.withColumnsRenamed(
            {name: f"customer_{name}" for name in ["source", *_DETAIL_COLUMNS]}
        )
    )
