"""Tests for the warehouse load jobs. All names, addresses and phone numbers are synthetic."""

import json
import os
import random
from datetime import date, datetime

import pytest

from starloom.plans.load import jobs
from starloom.plans.load.stages import STAGES, run_stages
from starloom.plans.reports.jobs import star_sales_by_country
from starloom.sources.catalog import read_table
from starloom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SimulatedStop,
    assert_same_rows,
    make_order_lines,
    collect_sorted_rows,
    stop_after_commits,
    make_product_rows,
    write_part_file,
    write_tables,
)

NOON = datetime(2021, 3, 5, 12)


def contents(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    tables = {**warehouse.tables, "rejects": warehouse.rejects}
    return {
        name: collect_sorted_rows(table.read().drop("order_details_sk"))
        for name, table in tables.items()
    }


@pytest.fixture(scope="module")
def loaded_dir(spark, awkward_dir, tmp_path_factory):
    """Return the warehouse directory after one uninterrupted load of the edge-case tables."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    jobs.load_warehouse(spark, awkward_dir, warehouse_dir)
    return warehouse_dir


def test_load_summary_matches_stored_row_counts(spark, loaded_dir):
    warehouse = Warehouse(spark, loaded_dir)
    load_summary = read_table(spark, f"{loaded_dir}/last_load").collect()
    assert {
        row.table_name: row.inserted for row in load_summary
    } == warehouse.row_counts()
    reject_counts = dict(
        warehouse.rejects.read().groupBy("table_name").count().collect()
    )
    assert {
        row.table_name: row.rejected for row in load_summary if row.rejected
    } == reject_counts


def test_stored_facts_have_resolved_dimension_keys(spark, awkward_dir, loaded_dir):
    expected_df = jobs.resolve_fact_keys(spark, awkward_dir)
    assert_same_rows(
        Warehouse(spark, loaded_dir).order_details.read().select(*expected_df.columns),
        expected_df,
    )


def test_report_from_stored_star_schema_matches_report_from_extracts(
    spark, awkward_dir, loaded_dir
):
    assert_same_rows(
        star_sales_by_country(spark, loaded_dir),
        star_sales_by_country(spark, awkward_dir),
    )


@pytest.mark.parametrize("commits", range(1, 7))
def test_load_resumes_after_interruption_at_any_commit(
    spark, awkward_dir, loaded_dir, output_dir, commits
):
    with stop_after_commits(commits), pytest.raises(SimulatedStop):
        jobs.load_warehouse(spark, awkward_dir, output_dir)
    assert not Warehouse(spark, output_dir).order_details.exists()
    jobs.load_warehouse(spark, awkward_dir, output_dir)
    assert contents(spark, output_dir) == contents(spark, loaded_dir)


def test_loading_same_files_is_idempotent(spark, awkward_dir, loaded_dir):
    contents_before = contents(spark, loaded_dir)
    results = run_stages(Warehouse(spark, loaded_dir), awkward_dir, *STAGES)
    assert all(
        result.inserted.isEmpty() and result.tally.candidates > 0 for result in results
    )
    assert contents(spark, loaded_dir) == contents_before


def test_loads_replaced_extract_with_same_size_and_mtime(spark, make_data, output_dir):
    data_dir = make_data()
    extract_path = f"{data_dir}/src_product.parquet/part-0.parquet"
    file_sizes = set()
    for product_id in (1, 2):
        write_part_file(
            data_dir, "src_product", [{"source": "AW", "product_id": product_id}]
        )
        os.utime(extract_path, (0, 0))
        file_sizes.add(os.path.getsize(extract_path))
        products_df = jobs.load_product_dimension(spark, data_dir, output_dir)
    assert len(file_sizes) == 1 and collect_sorted_rows(
        products_df.select("product_productid")
    ) == [(1,), (2,)]


def test_fact_surrogate_keys_have_no_large_gaps_across_write_tasks(
    spark, make_data, output_dir
):
    data_dir = make_data()
    for last_part in (6, 12):
        for part in range(last_part - 5, last_part + 1):
            write_part_file(
                data_dir,
                "src_order",
                [{"source": "AW", "order_id": part, "order_date": NOON}],
                part,
            )
        facts_df = jobs.load_order_details(spark, data_dir, output_dir)
    keys = sorted(key for (key,) in facts_df.select("order_details_sk").collect())
    assert keys[:6] == [1, 2, 3, 4, 5, 6] and len(set(keys)) == 12 and keys[-1] <= 18


def test_reload_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, output_dir
):
    jobs.reload_warehouse(spark, awkward_dir, str(tmp_path / "uninterrupted"))
    with stop_after_commits(8), pytest.raises(SimulatedStop):
        jobs.reload_warehouse(spark, awkward_dir, output_dir)
    jobs.reload_warehouse(spark, awkward_dir, output_dir)
    assert jobs.reload_warehouse(spark, awkward_dir, output_dir).isEmpty()
    assert contents(spark, output_dir) == contents(
        spark, str(tmp_path / "uninterrupted")
    )


def test_load_is_deterministic_and_idempotent_across_file_layouts(
    spark, awkward_dir, loaded_dir, tmp_path, output_dir
):
    tables = {
        name: random.Random(0).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    shuffled_dir = write_tables(
        tmp_path / "shuffled", **{name: rows[::2] for name, rows in tables.items()}
    )
    for name, rows in tables.items():
        write_part_file(shuffled_dir, name, rows[1::2], part=1)
    first_run_df = jobs.load_warehouse(spark, shuffled_dir, output_dir)
    assert contents(spark, output_dir) == contents(spark, loaded_dir)

    second_run_df = jobs.load_warehouse(spark, awkward_dir, output_dir)
    assert_same_rows(
        second_run_df,
        first_run_df.selectExpr(
            "table_name", "candidates", "0", "inserted + skipped", "rejected"
        ),
    )
    assert contents(spark, output_dir) == contents(spark, loaded_dir)


def test_product_dimension_sums_stock_and_keeps_products_without_category(
    spark, make_data
):
    data_dir = make_data(
        src_product=[
            {"source": "AW", "product_id": 1, "category_code": "5"},
            {"source": "AW", "product_id": 2},
        ],
        aw_inventory=[
            {"product_id": 1, "location_id": location_id, "quantity": location_id}
            for location_id in (3, 4)
        ],
        src_lookup=[
            {
                "source": "AW",
                "kind": "subcategory",
                "code": "5",
                "label": "Caps",
                "parent_code": "1",
            },
            {"source": "AW", "kind": "category", "code": "1", "label": "Clothing"},
        ],
    )
    products_df = jobs.load_product_dimension(spark, data_dir)
    assert_same_rows(
        products_df.select(
            "product_sk", "product_category", "product_subcategory", "product_quantity"
        ),
        [(1, "Clothing", "Caps", 7), (2, None, None, 0)],
    )


def test_store_uses_salesperson_contact_details_and_address_requires_phone(
    spark, make_data
):
    data_dir = make_data(
        src_customer=[
            {"source": "AW", "customer_id": "1", "store_id": 10},
            {"source": "AW", "customer_id": "2", "person_id": 30},
            {"source": "AC", "customer_id": "1", "city": "Upton"},
        ],
        aw_entity=[
            {
                "entity_id": 10,
                "kind": "store",
                "store_name": "Spokes",
                "sales_person_id": 20,
            },
            {"entity_id": 10, "kind": "address", "city": "Storeville"},
            {"entity_id": 20, "kind": "phone", "phone": "555-0100"},
            {"entity_id": 20, "kind": "address", "city": "Sellersby"},
            {"entity_id": 30, "kind": "address", "city": "Quietham"},
        ],
    )
    customers_df = jobs.load_customer_dimension(spark, data_dir).drop(
        "customer_address", "customer_zip"
    )
    assert collect_sorted_rows(customers_df) == [
        (1, "AC", "1", None, "Upton", None),
        (2, "AW", "1", "Spokes", "Sellersby", "555-0100"),
        (3, "AW", "2", None, None, None),
    ]


def test_orders_without_lines_are_kept_except_for_ac_source(spark, make_data):
    data_dir = make_data(
        src_order=[
            {"source": source, "order_id": 1, "order_date": NOON}
            for source in ("AW", "NW")
        ],
        ac_sales_order=[{"id": 1, "order_date": "05-Mar-2021 12:00:00 AM"}],
    )
    facts_df = jobs.load_order_details(spark, data_dir).select(
        "source", "product_productid", "order_date"
    )
    assert collect_sorted_rows(facts_df) == [
        ("AW", None, date(2021, 3, 5)),
        ("NW", None, date(2021, 3, 5)),
    ]


def test_rejected_row_reports_first_error_and_preserves_original_values(
    spark, make_data, output_dir
):
    header = {
        "id": 8,
        "cust_id": "007",
        "sales_rep": None,
        "order_date": " 31-Feb-2021 12:00:00 AM",
    }
    item = {"id": 8, "prod_id": 1, "quantity": "a dozen", "ship_date": ""}
    product = {"source": "AC", "product_id": 1, "list_price": "9.5", "stock": "1"}
    data_dir = make_data(
        ac_sales_order=[header], ac_sales_order_item=[item], src_product=[product]
    )
    rejects_df = jobs.load_rejected_rows(spark, data_dir, output_dir)
    assert collect_sorted_rows(rejects_df) == [
        ("order_details", "AC", 8, "order_date", "unreadable", header["order_date"])
    ]
    stored_reject = Warehouse(spark, output_dir).rejects.read().first()
    assert json.loads(stored_reject.original) == {**header, **item, "list_price": "9.5"}


def test_incremental_load_keeps_existing_products_and_continues_from_max_key(
    spark, make_data, output_dir
):
    data_dir = make_data(
        dw_product=make_product_rows({"product_sk": 40, "product_name": "old name"}),
        src_product=[
            {"source": "AW", "product_id": product_id, "name": "new name"}
            for product_id in (1, 5)
        ],
    )

    def run_incremental_load():
        products_df = jobs.load_new_products(spark, data_dir, output_dir)
        return collect_sorted_rows(
            products_df.select(
                "product_sk", "product_productid", "product_name", "is_new"
            )
        )

    assert run_incremental_load() == [
        (40, 1, "old name", False),
        (41, 5, "new name", True),
    ]
    write_part_file(
        data_dir, "src_product", [{"source": "AW", "product_id": 3}], part=1
    )
    assert run_incremental_load() == [
        (40, 1, "old name", False),
        (41, 5, "new name", False),
        (42, 3, None, True),
    ]


def test_new_order_lines_get_surrogate_keys_above_existing_max(
    spark, make_data, output_dir
):
    data_dir = make_data(
        dw_order_details=make_order_lines(
            {"order_details_sk": 2**40}, {"product_productid": None}
        ),
        src_order=[
            {"source": "AW", "order_id": order_id, "order_date": NOON}
            for order_id in (1, 2)
        ],
        src_order_line=[
            {"source": "AW", "order_id": 1, "product_id": product_id}
            for product_id in (1, 9, 9)
        ],
    )
    inserted_rows = jobs.load_new_order_details(spark, data_dir, output_dir).collect()
    assert [(row.order_id, row.product_productid) for row in inserted_rows] == [
        (1, 9),
        (1, 9),
    ]
    assert min(row.order_details_sk for row in inserted_rows) > 2**40
    write_part_file(data_dir, "src_order", [], part=1)
    assert jobs.load_new_order_details(spark, data_dir, output_dir).isEmpty()
    assert Warehouse(spark, output_dir).row_counts()["order_details"] == 4
