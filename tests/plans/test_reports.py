from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.plans.reports import estimates, jobs, sql, wide_sales
from starloom.sources.catalog import read_table
from starloom.sources.warehouse import Warehouse, read_facts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_order_lines,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    make_product_rows,
    create_df,
)

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


@pytest.fixture
def two_years(make_data):
    """Return a data directory with one product that sells 2 units at price 10 in 2020 and 3 at price 12 in 2021."""
    line_2021 = {
        "product_quantity": 3,
        "product_listprice": 12,
        "order_date": date(2021, 6, 1),
    }
    return make_data(
        dw_order_details=make_order_lines({"product_quantity": 2}, line_2021),
        dw_product=make_product_rows(
            {"product_name": "Bell", "product_category": "Bikes"}
        ),
    )


def test_year_filter_keeps_all_time_totals_unless_yearly_totals(spark, two_years):
    columns = ("order_year", "total_quantity", "total_winst")
    assert collect_sorted_rows(
        jobs.top_products_by_year(spark, two_years, year=2021).select(*columns)
    ) == [(2021, 5, 60)]
    yearly_df = jobs.top_products_by_year(spark, two_years, yearly_totals=True)
    assert collect_sorted_rows(yearly_df.select(*columns)) == [
        (2020, 2, 20),
        (2021, 3, 36),
    ]


def test_same_product_id_across_companies_shares_total_unless_by_company(
    spark, make_data
):
    data_dir = make_data(
        dw_order_details=make_order_lines(
            {"product_quantity": 2, "source": "NW"}, {"product_quantity": 3}
        )
    )
    assert collect_sorted_rows(
        jobs.report_sales_lines(spark, data_dir).select("total_quantity")
    ) == [(5,), (5,)]
    by_company_df = jobs.report_sales_lines(spark, data_dir, by_company=True)
    assert collect_sorted_rows(by_company_df.select("total_quantity")) == [(2,), (3,)]
    assert collect_sorted_rows(
        jobs.top_products(spark, data_dir, by_company=True).select(
            "order_id", "total_quantity"
        )
    ) == [(2, 3)]


def test_customer_ranking_counts_same_day_orders_once_and_supports_by_company(
    spark, make_data
):
    data_dir = make_data(
        dw_order_details=make_order_lines(
            {"product_quantity": 2, "source": "NW"}, {"product_quantity": 3}
        )
    )
    assert collect_sorted_rows(jobs.customer_ranking(spark, data_dir)) == [
        ("1", 1, 50, 1)
    ]
    by_company_df = jobs.customer_ranking(spark, data_dir, by_company=True)
    assert collect_sorted_rows(by_company_df) == [
        ("1", "AW", 1, 30, 1),
        ("1", "NW", 1, 20, 2),
    ]


def test_price_breaks_ties_between_products_with_same_name_and_order(spark, make_data):
    prices = {1: 9, 2: 4, 3: None, 4: 7}
    tied_lines = [
        {"order_id": 1, "product_productid": key, "product_listprice": price}
        for key, price in prices.items()
    ]
    lower_ranked_line = {
        "order_id": 1,
        "product_productid": 5,
        "product_listprice": 1,
        "product_quantity": 0,
    }
    top_df = jobs.top_products(
        spark,
        make_data(dw_order_details=make_order_lines(*tied_lines, lower_ranked_line)),
    )
    assert collect_sorted_rows(
        top_df.select("position", "product_name", "total_winst")
    ) == [(1, None, 4)]


def test_dashboard_matches_sql_with_candidate_pruning(spark, sample_dir, no_broadcasts):
    assert_matches_sql(
        jobs.sales_dashboard(spark, sample_dir), sql.DASHBOARD_VIEWS, sample_dir
    )


def make_product_sales(keys, **overrides):
    return [{"product_productid": key, "product_sk": key, **overrides} for key in keys]


@pytest.mark.parametrize("winner", [1, 2500, 5000])
def test_name_breaks_ties_when_tied_products_exceed_candidate_limit(
    spark, make_data, no_broadcasts, winner
):
    keys = range(1, 5001)
    products = make_product_rows(
        *({"product_name": "Axe" if key == winner else "Bell"} for key in keys)
    )
    data_dir = make_data(
        dw_order_details=make_order_lines(*make_product_sales(keys)),
        dw_product=products,
    )
    assert collect_sorted_rows(
        jobs.top_products(spark, data_dir, count=1).select("product_name")
    ) == [("Axe",)]


def test_ranks_year_with_no_sales_of_candidate_products(
    spark, make_data, no_broadcasts
):
    lines = make_product_sales([1], product_quantity=9) + make_product_sales(
        range(2, 300), product_quantity=5
    )
    data_dir = make_data(
        dw_order_details=make_order_lines(
            *lines, *make_product_sales([300], order_date=date(2021, 1, 1))
        ),
        dw_product=make_product_rows(
            *({"product_name": str(key)} for key in range(1, 301))
        ),
    )
    top_df = jobs.top_products_by_year(spark, data_dir, count=1)
    assert collect_sorted_rows(top_df.select("order_year", "product_name")) == [
        (2020, "1"),
        (2021, "300"),
    ]


def test_categories_are_ranked_by_line_count_not_quantity(spark, make_data):
    data_dir = make_data(
        dw_order_details=make_order_lines(
            {"product_quantity": 100}, {"product_sk": 2}, {"product_sk": 2}
        ),
        dw_product=make_product_rows(
            {"product_category": "A"}, {"product_category": "B"}
        ),
    )
    assert_same_rows(
        jobs.top_categories(spark, data_dir), [(1, "B", 2, 2 / 3), (2, "A", 1, 1 / 3)]
    )
    assert_same_rows(jobs.top_categories(spark, data_dir, count=1), [(1, "B", 2, 1.0)])


def test_top_categories_year_filter_prunes_partitions(spark, two_years, output_dir):
    Warehouse(spark, output_dir).adopt(two_years, "product", "order_details")
    categories_df = jobs.top_categories_by_year(spark, output_dir, year=2021)
    assert "PartitionFilters: [isnotnull(order_year" in get_physical_plan(categories_df)
    assert collect_sorted_rows(categories_df) == [(2021, 1, "Bikes", 1, 1.0)]


def test_dashboard_publishes_period_partitions_and_years_table(
    spark, two_years, output_dir
):
    views_df = jobs.sales_dashboard(spark, two_years, output_dir)
    assert_same_rows(
        read_table(spark, f"{output_dir}/dashboard_views").select(*views_df.columns),
        views_df,
    )
    assert {path.split("/")[-2] for path in views_df.inputFiles()} == {
        "period=all",
        "period=2020",
        "period=2021",
    }
    assert collect_sorted_rows(read_table(spark, f"{output_dir}/dashboard_years")) == [
        (2020,),
        (2021,),
    ]


def test_publishing_facts_is_idempotent(spark, awkward_dir, output_dir):
    for _ in range(2):
        jobs.publish_facts_by_year(spark, awkward_dir, output_dir)
    published_dir = Path(output_dir, "facts_by_year")
    assert_same_rows(
        spark.read.parquet(str(published_dir)), read_facts(spark, awkward_dir)
    )
    partition_dirs = sorted(
        str(path.relative_to(published_dir))
        for path in published_dir.rglob("*")
        if path.is_dir()
    )
    assert partition_dirs == ["order_year=2010", "order_year=2011", "order_year=2012"]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.sales_dashboard, "dashboard_views"),
        (jobs.publish_wide_sales, "wide_sales"),
    ],
)
def test_external_parquet_reader_sees_no_duplicates_after_rerun(
    spark, two_years, output_dir, job, name
):
    job(spark, two_years, output_dir)
    result_df = job(spark, two_years, output_dir)
    assert_same_rows(
        pq.read_table(f"{output_dir}/{name}").select(result_df.columns), result_df
    )


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["small dimensions", "large dimensions"]
)
def test_wide_sales_distributes_skewed_facts_across_tasks(
    spark, make_data, output_dir, monkeypatch, threshold
):
    monkeypatch.setattr(wide_sales, "_FACTS_PER_TASK", 2000, raising=False)
    # Skew the join keys: a third of the lines have null keys and a third share one hot key.
    keys = [(None, 1, i)[i % 3] for i in range(60_000)]
    data_dir = make_data(
        dw_order_details=make_order_lines(
            *(
                {"customer_sk": key, "product_sk": key, "employee_sk": key}
                for key in keys
            )
        ),
        dw_product=make_product_rows(
            *({"product_name": f"product {key}"} for key in range(100))
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = jobs.publish_wide_sales(spark, data_dir, output_dir)
    files = Path(output_dir, "wide_sales").glob("order_year=2020/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 7000
    assert_matches_sql(result_df, sql.WIDE_SALES, data_dir)


@parametrize_datasets
def test_customer_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = collect_sorted_rows(run_sql(sql.EXACT_CUSTOMERS_PER_CATEGORY, data_dir))
    estimated = collect_sorted_rows(jobs.approx_customers_per_category(spark, data_dir))
    assert estimated == [
        (*group, pytest.approx(customer_count, rel=0.05))
        for *group, customer_count in exact
    ]


def test_duplicate_rows_do_not_affect_high_cardinality_customer_estimate(spark):
    products_df = create_df(
        spark, [(1, "Bikes")], "product_sk long, product_category string"
    )
    facts_df = spark.range(200_000, numPartitions=3).selectExpr(
        "'AW' AS source",
        "string(id) AS customer_id",
        "1L AS product_sk",
        "2020 + id % 2 AS order_year",
    )
    baseline, with_duplicates = (
        dict(
            estimates.estimate_customers_per_category(df, products_df)
            .select("period", "customer_estimate")
            .collect()
        )
        for df in (facts_df, facts_df.union(facts_df).repartition(5, "customer_id"))
    )
    assert (
        baseline
        == with_duplicates
        == pytest.approx({"all": 200_000, "2020": 100_000, "2021": 100_000}, rel=0.03)
    )


@parametrize_datasets
def test_hot_product_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run_sql(sql.EXACT_LINES_PER_PRODUCT, data_dir))
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(jobs.approx_hot_products(spark, data_dir))
    }
    assert {
        product
        for product, (line_count, total) in exact.items()
        if line_count >= 0.01 * total
    } <= set(estimated)
    for product, (estimate, total) in estimated.items():
        line_count, exact_total = exact[product]
        assert (
            total == exact_total
            and line_count >= 0.006 * total
            and abs(estimate - line_count) <= 0.002 * total
        )


def test_finds_hot_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id < 3000 THEN -1 WHEN id % 100 = 0 THEN -2 WHEN id % 200 = 1 THEN -3 ELSE id END"
    facts_df = spark.range(300_000, numPartitions=6).selectExpr(
        "'AW' AS source", f"{product_expr} AS product_productid"
    )
    estimated = dict(
        estimates.estimate_frequent_products(facts_df)
        .select("product_productid", "line_estimate")
        .collect()
    )
    assert estimated == pytest.approx({-1: 3000, -2: 2970}, abs=600)


@parametrize_datasets
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers = run_sql(sql.CUSTOMER_FEATURES, data_dir)
    quantiles = jobs.approx_customer_quantiles(spark, data_dir).collect()
    assert len(quantiles) == (12 if len(customers) else 0)
    for feature, percentile, count, estimate in quantiles:
        values = [float(value) for value in customers[feature].to_pylist()]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.001) * count - 1
        )
