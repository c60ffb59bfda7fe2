"""Customer segmentation using k-means on purchase frequency and spending."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import revenue
from starloom.operators.kmeans import Cluster, Clustering, fit_kmeans
from starloom.operators.scaling import IDENTITY_BOUNDS, Bounds, compute_feature_bounds
from starloom.plans.reports.breakdowns import with_category
from starloom.plans.reports.customers import FEATURES, compute_customer_features
from starloom.schemas import DOUBLE, INT, LONG, make_schema, extend
from starloom.sources.inputs import create_literal_df
from starloom.sources.stored_table import StoredTable

# Default number of segments, and the random seed for initializing the cluster centers.
SEGMENT_COUNT = 7
SEED = 405

_ORDERS, _AMOUNT = FEATURES
_CLUSTER_SCHEMA = make_schema(
    cluster_no=INT,
    center_orders=DOUBLE,
    center_amount=DOUBLE,
    members=LONG,
    squared_distance=DOUBLE,
)
_MODEL_SCHEMA = extend(
    _CLUSTER_SCHEMA,
    min_orders=DOUBLE,
    max_orders=DOUBLE,
    min_amount=DOUBLE,
    max_amount=DOUBLE,
)


def fit_segments(
    customers: DataFrame, k: int = SEGMENT_COUNT, scaled: bool = True
) -> Clustering:
    """Cluster customers into ``k`` segments, min-max scaling the features if ``scaled`` is set."""
    return fit_for_each_k(customers, [k], scaled)[k]


def fit_for_each_k(
    customers: DataFrame, k_values: Iterable[int], scaled: bool = True
) -> dict[int, Clustering]:
    """Fit one clustering per k, as in :func:`fit_segments`, sharing the passes over the data."""
    bounds = (
        compute_feature_bounds(customers, FEATURES)
        if scaled
        else dict.fromkeys(FEATURES, IDENTITY_BOUNDS)
    )
    return fit_kmeans(customers, bounds, k_values, SEED)


def assign_segments(customers: DataFrame, clustering: Clustering) -> DataFrame:
    """Add each customer's scaled features, ``cluster_no`` and cluster center."""
    return clustering.assign(customers).select(
        *customers.columns,
        clustering.bounds[_ORDERS].scale(_ORDERS).alias("scaled_orders"),
        clustering.bounds[_AMOUNT].scale(_AMOUNT).alias("scaled_amount"),
        "cluster_no",
        F.expr("centre[0] AS center_orders"),
        F.expr("centre[1] AS center_amount"),
    )


def _to_cluster_rows(clustering: Clustering) -> list[tuple]:
    return [
        (cluster_no, *center, *stats)
        for cluster_no, (center, *stats) in enumerate(clustering.clusters)
    ]


def build_cluster_table(
    spark: SparkSession, clusterings: dict[int, Clustering]
) -> DataFrame:
    """Return one row per ``k`` and cluster, with its center, member count and sum of squared distances."""
    rows = [
        (*cluster, k)
        for k, clustering in clusterings.items()
        for cluster in _to_cluster_rows(clustering)
    ]
    return create_literal_df(spark, rows, extend(_CLUSTER_SCHEMA, k=INT)).select(
        "k", *_CLUSTER_SCHEMA.names
    )


class SegmentModelStore:
    """Persists a clustering as ``customer_segments`` (or ``customer_segments_unscaled``) in ``output_dir``.

    There is one row per cluster. Every row repeats the scaling bounds, so centers and bounds are saved in one commit.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, scaled: bool = True
    ) -> None:
        table_name = "customer_segments" if scaled else "customer_segments_unscaled"
        self.table = StoredTable(spark, f"{output_dir}/{table_name}", _MODEL_SCHEMA)

    def save(self, clustering: Clustering) -> None:
        """Save ``clustering``, overwriting any existing model."""
        bounds = (*clustering.bounds[_ORDERS], *clustering.bounds[_AMOUNT])
        rows = [(*cluster, *bounds) for cluster in _to_cluster_rows(clustering)]
        self.table.replace(create_literal_df(self.table.spark, rows, _MODEL_SCHEMA))

    def load(self) -> Clustering:
        """Load the saved clustering."""
        rows = sorted(self.table.read().collect())
        if not rows:
            raise ValueError(f"There are no customer segments in {self.table.path}.")
        first = rows[0]
        return Clustering(
            {
                _ORDERS: Bounds(first.min_orders, first.max_orders),
                _AMOUNT: Bounds(first.min_amount, first.max_amount),
            },
            [
                Cluster(
                    (row.center_orders, row.center_amount),
                    row.members,
                    row.squared_distance,
                )
                for row in rows
            ],
        )


def compute_features_from_extract(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute customer features from an order extract, ignoring orders with a null ``order_date``."""
    renamed_lines = lines.withColumnsRenamed(
        {"quantity": "product_quantity", "unit_price": "product_listprice"}
    )
    order_amounts = renamed_lines.groupBy("order_id", "source").agg(
        revenue().alias("order_amount")
    )
    dated_orders = headers.filter("order_date IS NOT NULL").withColumn(
        "order_date", F.col("order_date").cast("date")
    )
    return compute_customer_features(
        dated_orders.join(order_amounts, ["order_id", "source"], "left"),
        amount="order_amount",
    )


def compute_category_mix(
    facts: DataFrame, products: DataFrame, customers: DataFrame, clustering: Clustering
) -> DataFrame:
    """Return customer count, line count and revenue for every segment and every category bought by any segment."""
    lines = facts.filter("customer_id IS NOT NULL").select(
        "customer_id", "product_sk", "product_quantity", "product_listprice"
    )
    purchases = (
        with_category(lines, products)
        .groupBy("customer_id", "product_category")
        .agg(F.count("*").alias("lines"), revenue().alias("amount"))
    )
    segment_category_totals = (
        purchases.join(
            clustering.assign(customers).select("customer_id", "cluster_no"),
            "customer_id",
        )
        .groupBy("cluster_no", "product_category")
        .agg(
            F.expr(
                "(count(*) AS customers, sum(lines) AS lines, sum(amount) AS amount) AS cell"
            )
        )
    )
    category_totals = segment_category_totals.groupBy("product_category").agg(
        F.expr("sum(cell.lines) AS category_lines"),
        F.expr("map_from_entries(collect_list((cluster_no, cell))) AS cells"),
    )
    centers = F.lit([list(cluster.centre) for cluster in clustering.clusters]).cast(
        "array<array<double>>"
    )
    return category_totals.select(
        "*", F.posexplode(centers).alias("cluster_no", "centre")
    ).selectExpr(
        "cluster_no",
        "product_category",
        "category_lines",
        "centre[0] AS center_orders",
        "centre[1] AS center_amount",
        "coalesce(cells[cluster_no].customers, 0) AS customer_count",
        "coalesce(cells[cluster_no].lines, 0) AS line_count",
        "coalesce(cells[cluster_no].amount, 0) AS revenue",
    )
