"""Streaming job entry points. Each processes the input available in ``data_dir`` and returns its stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starloom.functions.measures import revenue
from starloom.functions.periods import order_year, season
from starloom.operators.joins import anti_join_history, build_value_filter
from starloom.operators.numbering import add_row_numbers, with_partition_offsets
from starloom.plans.load.dates import ORDER_DATES, one_row_per_date, unseen_dates
from starloom.plans.load.facts import StagedOrderLines
from starloom.plans.load.feeds import ORDER_FEED
from starloom.plans.load.orders import build_file_order_candidates
from starloom.plans.models.seasons import SeasonTreeStore, SeasonExamples
from starloom.plans.reports.categories import category_lines
from starloom.schemas import DATE, INT, LONG, MONEY_SUM, ORDER_LINE, TEXT, make_schema
from starloom.sources.inputs import read_inputs
from starloom.sources.scratch import materialize
from starloom.sources.stored_table import Batch, StoredTable
from starloom.sources.summary_table import SummaryTable
from starloom.sources.warehouse import Warehouse, read_products, read_facts_and_products
from starloom.streaming.leaderboard import PRODUCT_KEY, Leaderboard
from starloom.streaming.order_matching import OrderMatcher, union_headers_and_lines
from starloom.streaming.runner import Pace, StreamJob

_CUSTOMER_NATURAL_KEY = ["customer_id", "source"]
_YEAR_CATEGORY_KEY = ["order_year", "product_category"]

_CUSTOMER_KEYS_SCHEMA = make_schema(source=TEXT, customer_id=TEXT, customer_sk=LONG)
_CUSTOMER_ARRIVALS_SCHEMA = make_schema(source=TEXT, customer_id=TEXT, arrivals=LONG)
_CUSTOMER_FEATURES_SCHEMA = make_schema(
    source=TEXT,
    customer_id=TEXT,
    order_days=ArrayType(DATE),
    totalpurchaseamount=MONEY_SUM,
)
_CATEGORY_COUNTS_SCHEMA = make_schema(
    order_year=INT, product_category=TEXT, line_count=LONG
)


def stream_load_order_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream AC's order items into the fact table of the warehouse in ``output_dir``.

    Invalid items go to the rejects table. Incoming items are not deduplicated against stored facts, so an item must
    not appear in a batch load's extracts before it has been streamed.
    """
    job = StreamJob(spark, "order_items", data_dir, output_dir, pace)

    def load_items(items_df: DataFrame, batch: Batch) -> None:
        warehouse = Warehouse(spark, job.folder)
        if warehouse.order_details.has_batch(batch):
            return
        headers_df, products_df = read_inputs(
            spark, data_dir, "ac_sales_order", "src_product"
        )
        candidates_df = build_file_order_candidates(
            headers_df.filter(build_value_filter(items_df, "id")), items_df, products_df
        )
        staged_lines = StagedOrderLines(
            materialize(with_partition_offsets(candidates_df), "item-candidates")
        )
        if not warehouse.rejects.has_batch(batch):
            warehouse.rejects.append(ORDER_FEED.rejects(staged_lines.suspects()), batch)
        staged_lines.append_to(warehouse, skip_stored=False, batch=batch)

    job.for_each_batch(job.read("ac_sales_order_item"), load_items)
    return Warehouse(spark, job.folder).order_details.read().select(*ORDER_LINE.names)


def stream_match_orders_and_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join the order header and order line streams into ``matched_lines``, whichever side arrives first."""
    job = StreamJob(spark, "order_matching", data_dir, output_dir, pace)
    matcher = OrderMatcher(spark, job.folder)
    job.for_each_batch(
        union_headers_and_lines(job.read("src_order"), job.read("src_order_line")),
        matcher.apply,
    )
    return matcher.matched.read()


def stream_customer_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Assign each new customer a surrogate key in ``customer_keys``, and count the duplicate rows skipped."""
    job = StreamJob(spark, "customer_keys", data_dir, output_dir, pace)
    keys_table = StoredTable(
        spark,
        f"{job.folder}/customer_keys",
        _CUSTOMER_KEYS_SCHEMA,
        surrogate_key="customer_sk",
    )
    arrivals_table = SummaryTable(
        spark,
        f"{job.folder}/customer_arrivals",
        _CUSTOMER_ARRIVALS_SCHEMA,
        _CUSTOMER_NATURAL_KEY,
    )

    def assign_keys(customers_df: DataFrame, batch: Batch) -> None:
        counts_df = customers_df.groupBy(*_CUSTOMER_NATURAL_KEY).agg(
            F.count("*").alias("arrivals")
        )
        if not keys_table.has_batch(batch):
            existing_keys_df = keys_table.read().filter(
                build_value_filter(customers_df, "customer_id")
            )
            new_customers_df = anti_join_history(
                counts_df.select(*_CUSTOMER_NATURAL_KEY),
                existing_keys_df,
                _CUSTOMER_NATURAL_KEY,
            )
            keys_table.append(
                add_row_numbers(
                    new_customers_df,
                    _CUSTOMER_NATURAL_KEY,
                    "customer_sk",
                    keys_table.next_key(),
                ),
                batch,
            )
        arrivals_table.merge(counts_df, batch)

    job.for_each_batch(
        job.read("src_customer").select(*_CUSTOMER_NATURAL_KEY), assign_keys
    )
    joined_df = keys_table.read().join(arrivals_table.read(), _CUSTOMER_NATURAL_KEY)
    return joined_df.selectExpr(
        *_CUSTOMER_KEYS_SCHEMA.names, "arrivals - 1 AS skipped_rows"
    )


def stream_date_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append new order and shipping dates from incoming facts to ``date_table``."""
    job = StreamJob(spark, "dates", data_dir, output_dir, pace)

    def append_new_dates(facts_df: DataFrame, batch: Batch) -> None:
        table = Warehouse(spark, job.folder).date_table
        if not table.has_batch(batch):
            table.append(
                unseen_dates(one_row_per_date(facts_df, ORDER_DATES), table.read()),
                batch,
            )

    job.for_each_batch(
        job.read("dw_order_details").select(*ORDER_DATES), append_new_dates
    )
    return Warehouse(spark, job.folder).date_table.read()


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    count: int = 10,
) -> DataFrame:
    """Maintain the top ``count`` products in ``best_sellers`` as facts arrive. Product returns can lower a rank."""
    job = StreamJob(spark, "best_sellers", data_dir, output_dir, pace)
    leaderboard = Leaderboard(spark, job.folder, count)
    sales_df = job.read("dw_order_details").select(*PRODUCT_KEY, "product_quantity")
    job.for_each_batch(
        sales_df,
        lambda facts_df, batch: leaderboard.apply(
            facts_df, read_products(spark, data_dir), batch
        ),
    )
    return leaderboard.best_sellers.read()


def stream_category_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain order line counts per year and category in ``category_counts`` as facts arrive."""
    job = StreamJob(spark, "category_counts", data_dir, output_dir, pace)
    # The table is small, so every merge rewrites it in full.
    counts_table = SummaryTable(
        spark,
        f"{job.folder}/category_counts",
        _CATEGORY_COUNTS_SCHEMA,
        _YEAR_CATEGORY_KEY,
        max_parts=1,
    )

    def update_counts(facts_df: DataFrame, batch: Batch) -> None:
        product_counts_df = category_lines(
            facts_df, read_products(spark, data_dir), "order_year"
        ).dropna()
        counts_table.merge(
            product_counts_df.groupBy(*_YEAR_CATEGORY_KEY).agg(
                F.sum("line_count").alias("line_count")
            ),
            batch,
        )

    job.for_each_batch(
        job.read("dw_order_details").select("product_sk", order_year()), update_counts
    )
    return counts_table.read()


def stream_customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain order dates and total spend per company and customer in ``customer_features`` as facts arrive.

    Each customer's state is one sum and a set of distinct dates, so it is bounded by the date range, not line count.
    """
    job = StreamJob(spark, "customer_features", data_dir, output_dir, pace)
    features_table = SummaryTable(
        spark,
        f"{job.folder}/customer_features",
        _CUSTOMER_FEATURES_SCHEMA,
        _CUSTOMER_NATURAL_KEY,
    )

    def update_features(facts_df: DataFrame, batch: Batch) -> None:
        aggregates_df = facts_df.groupBy(*_CUSTOMER_NATURAL_KEY).agg(
            F.collect_set("order_date").alias("order_days"),
            revenue().alias("totalpurchaseamount"),
        )
        features_table.merge(aggregates_df, batch)

    purchases_df = job.read("dw_order_details").filter("customer_id IS NOT NULL")
    job.for_each_batch(
        purchases_df.select(
            *_CUSTOMER_NATURAL_KEY,
            "order_date",
            "product_quantity",
            "product_listprice",
        ),
        update_features,
    )
    return features_table.read().selectExpr(
        "source",
        "customer_id",
        "bigint(size(order_days)) AS amountoforders",
        "totalpurchaseamount",
    )


def stream_predict_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming orders into ``order_predictions`` with the saved season decision tree, fitting one if needed."""
    job = StreamJob(spark, "order_predictions", data_dir, output_dir, pace)
    model_store = SeasonTreeStore(spark, job.folder)
    if not model_store.table.exists():
        model_store.save(
            SeasonExamples(*read_facts_and_products(spark, data_dir)).fit_tree()
        )
    model = model_store.load()
    orders_df = job.read("src_order").select(
        "source", "order_id", season("order_date").alias("season")
    )
    return job.append_to(
        orders_df.withColumn("predicted_code", model.predict(orders_df.season)),
        "order_predictions",
    )
