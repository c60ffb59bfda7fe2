from datetime import date, datetime

import pytest

from starloom.plans.load.jobs import (
    load_new_order_details,
    load_warehouse,
    resolve_fact_keys,
)
from starloom.plans.maintenance import jobs
from starloom.plans.maintenance.facts import deduplicate_facts
from starloom.plans.reports.jobs import load_and_rank_products
from starloom.sources.catalog import read_table
from starloom.sources.stored_table import Batch
from starloom.sources.warehouse import Warehouse, read_facts, read_products
from tests.support import (
    NO_BROADCAST_CONF,
    SimulatedStop,
    assert_same_rows,
    make_order_lines,
    collect_sorted_rows,
    settings,
    stop_after_commits,
    make_product_rows,
    write_part_file,
)


def add_order(data_dir, order_id, order_date):
    """Append an order with quantity 2 and unit price 5 to the source extracts as new part files."""
    order = {"source": "AW", "order_id": order_id}
    write_part_file(
        data_dir, "src_order", [{**order, "order_date": order_date}], part=order_id
    )
    write_part_file(
        data_dir,
        "src_order_line",
        [{**order, "product_id": 1, "quantity": 2, "unit_price": 5}],
        part=order_id,
    )


def test_upsert_persists_result_and_is_idempotent(spark, awkward_dir, output_dir):
    first_run_df = jobs.upsert_products(spark, awkward_dir, output_dir)
    assert_same_rows(read_products(spark, output_dir), first_run_df.drop("action"))
    second_run_df = jobs.upsert_products(spark, awkward_dir, output_dir)
    assert_same_rows(second_run_df.drop("action"), first_run_df.drop("action"))
    assert collect_sorted_rows(second_run_df.select("action").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]


def test_interrupted_upsert_leaves_table_unchanged(spark, awkward_dir, output_dir):
    with stop_after_commits(2), pytest.raises(SimulatedStop):
        jobs.upsert_products(spark, awkward_dir, output_dir)
    assert_same_rows(
        Warehouse(spark, output_dir).product.read(), read_products(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.merge_shipping_dates, ["shipping_date"]),
        (jobs.repair_product_keys, ["product_sk"]),
        (jobs.repair_customer_and_employee_keys, ["customer_sk", "employee_sk"]),
    ],
)
@pytest.mark.parametrize(
    "joins", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_correction_updates_only_reported_values_and_is_idempotent(
    spark, awkward_dir, output_dir, job, columns, joins
):
    with settings(spark, joins):
        reported_rows = (
            job(spark, awkward_dir, output_dir)
            .select("order_details_sk", *columns)
            .collect()
        )
    updates_by_key = {row.order_details_sk: row.asDict() for row in reported_rows}
    assert updates_by_key
    original_rows = [row.asDict() for row in read_facts(spark, awkward_dir).collect()]
    expected = [
        tuple((row | updates_by_key.get(row["order_details_sk"], {})).values())
        for row in original_rows
    ]
    assert_same_rows(Warehouse(spark, output_dir).order_details.read(), expected)
    with stop_after_commits(0):
        job(spark, awkward_dir, output_dir)


def test_correction_rewrites_only_affected_year_partitions(
    spark, make_data, output_dir
):
    data_dir = make_data(
        dw_order_details=make_order_lines(
            {"order_date": date(2019, 5, 1)}, {"order_date": date(2020, 5, 1)}
        ),
        src_order=[
            {"source": "AW", "order_id": 2, "ship_date": datetime(2020, 5, 9, 8)}
        ],
    )
    Warehouse(spark, output_dir).adopt(data_dir, "order_details")
    files_before = read_facts(spark, output_dir).inputFiles()
    jobs.merge_shipping_dates(spark, data_dir, output_dir)
    (rewritten_file,) = set(read_facts(spark, output_dir).inputFiles()) - set(
        files_before
    )
    assert "order_year=2020" in rewritten_file


def test_null_key_repair_does_not_rewrite_files_of_complete_lines(
    spark, make_data, output_dir
):
    shipped_line = {"shipping_date": date(2020, 1, 20)}
    data_dir = make_data(
        dw_order_details=make_order_lines(
            *[shipped_line] * 50, {**shipped_line, "product_sk": None}
        ),
        dw_product=make_product_rows({}),
    )
    Warehouse(spark, output_dir).adopt(data_dir, "order_details")
    files_before = set(read_facts(spark, output_dir).inputFiles())
    jobs.repair_product_keys(spark, data_dir, output_dir)
    facts_df = read_facts(spark, output_dir)
    assert spark.read.parquet(*set(facts_df.inputFiles()) - files_before).count() == 1
    assert collect_sorted_rows(facts_df.groupBy("product_sk").count()) == [(1, 51)]


def test_key_repair_for_late_arriving_dimensions_matches_full_load(
    spark, awkward_dir, output_dir
):
    load_and_rank_products(spark, awkward_dir, output_dir)
    load_warehouse(spark, awkward_dir, output_dir)
    jobs.repair_customer_and_employee_keys(spark, awkward_dir, output_dir)
    expected_df = resolve_fact_keys(spark, awkward_dir)
    assert_same_rows(
        read_facts(spark, output_dir).select(*expected_df.columns), expected_df
    )


def test_upsert_applies_to_both_surrogate_keys_of_duplicate_customer(spark, make_data):
    existing_customers = [(3, "A", "Upton"), (7, "A", "upton"), (9, "B", "")]
    data_dir = make_data(
        dw_customer=[
            {
                "customer_sk": customer_sk,
                "customer_source": "NW",
                "customer_id": customer_id,
                "customer_city": city,
            }
            for customer_sk, customer_id, city in existing_customers
        ],
        src_customer=[
            {"source": source, "customer_id": "A", "city": "Upton"}
            for source in ("NW", "AC")
        ],
    )
    customers_df = jobs.upsert_customers(spark, data_dir).select(
        "customer_sk", "customer_city", "action"
    )
    assert_same_rows(
        customers_df,
        [
            (3, "Upton", "unchanged"),
            (7, "Upton", "updated"),
            (9, "", "kept"),
            (10, "Upton", "inserted"),
        ],
    )


def test_merge_remaps_fact_keys_before_deleting_duplicate_dimension_rows(
    spark, make_data, output_dir
):
    duplicate_product = {"product_productid": 1}
    data_dir = make_data(
        dw_product=make_product_rows(
            duplicate_product,
            duplicate_product,
            duplicate_product,
            {**duplicate_product, "product_source": "NW"},
        ),
        dw_order_details=make_order_lines(
            *({"product_sk": key} for key in (1, 2, 2, 4, 99, None))
        ),
    )
    merged_df = jobs.merge_repeated_dimension_rows(spark, data_dir)
    assert collect_sorted_rows(merged_df) == [
        ("product", 2, 1, "AW", "1", 2, 3),
        ("product", 3, 1, "AW", "1", 0, 3),
    ]

    with stop_after_commits(5), pytest.raises(SimulatedStop):
        jobs.merge_repeated_dimension_rows(spark, data_dir, output_dir)
    assert_same_rows(
        read_facts(spark, output_dir).select("product_sk"),
        [(1,), (1,), (1,), (4,), (99,), (None,)],
    )
    jobs.merge_repeated_dimension_rows(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        read_products(spark, output_dir).select("product_sk")
    ) == [(1,), (4,)]
    with stop_after_commits(0):
        assert jobs.merge_repeated_dimension_rows(spark, data_dir, output_dir).isEmpty()


def test_deduplication_keeps_first_line_with_its_original_keys(
    spark, make_data, output_dir
):
    lines = make_order_lines(
        {"order_id": 1, "customer_sk": None},
        {"order_id": 1},
        {"order_id": 1, "product_quantity": 2},
    )
    jobs.remove_reloaded_lines(spark, make_data(dw_order_details=lines), output_dir)
    deduplicated_df = read_table(spark, f"{output_dir}/distinct_order_details")
    assert collect_sorted_rows(
        deduplicated_df.select("order_details_sk", "customer_sk", "removed_copies")
    ) == [(1, None, 1), (3, 1, 0)]
    assert (
        deduplicate_facts(
            deduplicated_df.selectExpr("*", "year(order_date) AS order_year")
        ).count()
        == 2
    )


def test_monthly_summary_does_not_double_count_overlapping_extracts_and_loads(
    spark, make_data, output_dir
):
    data_dir = make_data(dw_order_details=make_order_lines({}))
    Warehouse(spark, output_dir).adopt(data_dir, "order_details")

    def refresh():
        return collect_sorted_rows(
            jobs.refresh_monthly_sales(
                spark, data_dir, output_dir, warehouse_dir=output_dir
            ).drop("source")
        )

    add_order(data_dir, 2, datetime(2020, 2, 20))
    february_row = (date(2020, 2, 1), 1, 2, 10, 1)
    assert refresh() == refresh() == [(date(2020, 1, 1), 1, 1, 10, 0), february_row]
    add_order(data_dir, 3, datetime(2020, 1, 2))
    load_new_order_details(spark, data_dir, output_dir)
    assert refresh() == [(date(2020, 1, 1), 2, 3, 20, 1), february_row]


@pytest.mark.parametrize("commits", range(3))
def test_refresh_resumes_after_interruption(spark, make_data, output_dir, commits):
    data_dir = make_data(dw_order_details=make_order_lines({}))
    add_order(data_dir, 2, datetime(2020, 1, 20))
    with stop_after_commits(commits), pytest.raises(SimulatedStop):
        jobs.refresh_monthly_sales(spark, data_dir, output_dir)
    add_order(data_dir, 3, datetime(2020, 1, 21))
    assert collect_sorted_rows(
        jobs.refresh_monthly_sales(spark, data_dir, output_dir)
    ) == [("AW", date(2020, 1, 1), 3, 5, 30, 2)]


def test_compaction_preserves_rows_keys_and_batches_and_lists_purgeable_folders(
    spark, awkward_dir, output_dir
):
    table = Warehouse(spark, output_dir).product
    products_df = read_products(spark, awkward_dir)
    for part in range(3):
        table.append(
            products_df.filter(products_df.product_sk % 3 == part), Batch("parts", part)
        )
    assert jobs.compact_tables(spark, output_dir, max_small_folders=3).isEmpty()
    purgeable_df = jobs.compact_tables(spark, output_dir, max_small_folders=2)
    assert collect_sorted_rows(purgeable_df.select("table_name")) == [("product",)] * 3
    compacted_table = Warehouse(spark, output_dir).product
    assert compacted_table.next_key() == table.next_key() and compacted_table.has_batch(
        Batch("parts", 0)
    )
    assert not set(compacted_table.read().inputFiles()) & set(table.read().inputFiles())
    assert_same_rows(compacted_table.read(), products_df)
