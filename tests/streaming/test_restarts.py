"""The order of arrival, the batch sizes and stops at any commit must not show in a stream's result."""

import os
import random
import shutil
import threading
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starloom.plans.load.jobs import load_product_dimension
from starloom.plans.load.sql import REJECTED_ROWS
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs, sql
from starloom.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_order_lines,
    collect_sorted_rows,
    stop_after_commits,
    make_product_rows,
    write_part_file,
    write_tables,
)

# Each job with the SQL of its final result and the tables that it reads as streams.
STREAMS = {
    jobs.stream_load_order_items: (sql.AC_ORDER_LINES, ["ac_sales_order_item"]),
    jobs.stream_match_orders_and_lines: (
        sql.MATCHED_LINES,
        ["src_order", "src_order_line"],
    ),
    jobs.stream_customer_keys: (sql.CUSTOMER_ARRIVALS, ["src_customer"]),
    jobs.stream_date_dimension: (sql.FACT_DATES, ["dw_order_details"]),
    jobs.stream_top_products: (sql.BEST_SELLING_NAMES, ["dw_order_details"]),
    jobs.stream_category_counts: (sql.CATEGORY_COUNTS, ["dw_order_details"]),
    jobs.stream_customer_features: (
        sql.COMPANY_CUSTOMER_FEATURES,
        ["dw_order_details"],
    ),
    jobs.stream_predict_categories: (sql.ORDER_PREDICTIONS, ["src_order"]),
}


def run_with_restarts(run):
    """Run a stream to its end, stopping it after every single commit."""
    for _ in range(20):
        try:
            with stop_after_commits(1):
                return run()
        except StreamingQueryException as error:
            assert "SimulatedStop" in str(error)
    pytest.fail("The stream makes no progress.")


def simulate_crash_before_checkpoint_commit(output_dir):
    """Leave the stream as if it had stopped between its last table's commit and Spark's own."""
    last = max(
        Path(output_dir).glob("_progress/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last.with_name(f".{last.name}.crc").unlink()
    last.unlink()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_arrivals_with_stops_and_a_replayed_batch(
    spark, tmp_path, output_dir, job
):
    statement, streamed = STREAMS[job]
    tables = generate_edge_case_tables(seed=2)
    arrivals = {
        name: random.Random(name).sample(tables[name], len(tables[name]))
        for name in streamed
    }
    data_dir = write_tables(
        tmp_path / "data",
        **{**tables, **{name: rows[::3] for name, rows in arrivals.items()}},
    )

    def run():
        return job(spark, data_dir, output_dir, Pace(files_per_batch=1))

    run()
    simulate_crash_before_checkpoint_commit(output_dir)
    for name, rows in arrivals.items():
        for part in (1, 2):
            write_part_file(data_dir, name, rows[part::3], part)
    assert_matches_sql(run_with_restarts(run).drop("customer_sk"), statement, data_dir)
    if job is jobs.stream_load_order_items:
        expected = f"FROM ({REJECTED_ROWS}) WHERE table_name = 'order_details' AND source = 'AC'"
        assert_matches_sql(
            Warehouse(spark, output_dir).rejects.read().drop("original"),
            expected,
            data_dir,
        )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_tables_restored_without_their_progress_stop_the_stream(
    spark, awkward_dir, tmp_path, output_dir, job
):
    job(spark, awkward_dir, output_dir)
    restored = shutil.copytree(
        output_dir, tmp_path / "restored", ignore=shutil.ignore_patterns("_progress")
    )
    with stop_after_commits(0), pytest.raises(Exception, match="Restore"):
        job(spark, awkward_dir, str(restored))


def test_a_customers_key_never_changes_and_later_ones_are_higher(
    spark, make_data, output_dir
):
    def customers(*ids):
        return [{"source": "NW", "customer_id": customer_id} for customer_id in ids]

    data_dir = make_data(src_customer=customers("M", "Z"))
    assert collect_sorted_rows(
        jobs.stream_customer_keys(spark, data_dir, output_dir)
    ) == [("NW", "M", 1, 0), ("NW", "Z", 2, 0)]
    write_part_file(data_dir, "src_customer", customers("Z", "A", "Z"), part=1)
    keys = jobs.stream_customer_keys(spark, data_dir, output_dir)
    assert collect_sorted_rows(keys) == [
        ("NW", "A", 3, 0),
        ("NW", "M", 1, 0),
        ("NW", "Z", 2, 2),
    ]


def test_a_return_in_a_very_old_file_makes_the_leader_fall_back(
    spark, make_data, output_dir
):
    data_dir = make_data(
        dw_order_details=make_order_lines(
            {"product_quantity": 5}, {"product_productid": 2, "product_sk": 2}
        ),
        dw_product=make_product_rows({"product_name": "Axe"}, {"product_name": "Bell"}),
    )
    assert collect_sorted_rows(
        jobs.stream_top_products(spark, data_dir, output_dir, count=1)
    ) == [(1, "Axe", 5)]
    write_part_file(
        data_dir, "dw_order_details", make_order_lines({"product_quantity": -5}), part=1
    )
    os.utime(f"{data_dir}/dw_order_details.parquet/part-1.parquet", (10**9, 10**9))
    assert collect_sorted_rows(
        jobs.stream_top_products(spark, data_dir, output_dir, count=1)
    ) == [(1, "Bell", 1)]


def test_streamed_items_get_the_keys_of_the_stored_dimensions(
    spark, make_data, output_dir
):
    data_dir = make_data(
        src_product=[
            {"source": source, "product_id": 1, "stock": "1"} for source in ("NW", "AC")
        ],
        ac_sales_order=[{"id": 1, "order_date": "05-Mar-2024 12:00:00 AM"}],
    )
    load_product_dimension(spark, data_dir, output_dir)
    for part in (1, 2):
        write_part_file(
            data_dir, "ac_sales_order_item", [{"id": 1, "prod_id": 1}], part
        )
    jobs.stream_load_order_items(spark, data_dir, output_dir, Pace(files_per_batch=1))
    facts = Warehouse(spark, output_dir).order_details.read()
    assert collect_sorted_rows(facts.select("order_details_sk", "product_sk")) == [
        (1, 2),
        (2, 2),
    ]


def test_a_polling_stream_keeps_taking_in_new_files(
    spark, make_data, tmp_path, output_dir
):
    data_dir = make_data(dw_order_details=make_order_lines({}))

    def wait_for(count):
        deadline = time.monotonic() + 120
        while Warehouse(spark, output_dir).date_table.read().count() < count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    stream = threading.Thread(
        target=jobs.stream_date_dimension,
        args=(spark, data_dir, output_dir, Pace(None, 0.2)),
    )
    stream.start()
    try:
        wait_for(1)
        # Written elsewhere first, so that the stream never sees half a file.
        write_part_file(
            tmp_path,
            "dw_order_details",
            make_order_lines({"order_date": date(1999, 9, 9)}),
            part=1,
        )
        os.link(
            *(
                f"{folder}/dw_order_details.parquet/part-1.parquet"
                for folder in (tmp_path, data_dir)
            )
        )
        wait_for(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream.join()
