"""Regression models of monthly product demand.

The default model is explanatory only: ``total_price`` and the summed keys grow with the number of lines sold
(target leakage), so its fit does not reflect forecast accuracy. :func:`backtest` measures that using only earlier
months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import revenue, exact_sum
from starloom.functions.sampling import REGRESSION_HOLDOUT
from starloom.operators.least_squares import (
    LinearModel,
    fit_linear,
    compute_regression_metrics,
)
from starloom.operators.scaling import Bounds
from starloom.schemas import DOUBLE, TEXT, make_schema
from starloom.sources.inputs import create_literal_df
from starloom.sources.scratch import materialize
from starloom.sources.stored_table import StoredTable

# The columns of an observation, and the features the default model uses to predict its quantity.
OBSERVATION_COLUMNS = (
    "product_sk",
    "order_month",
    "quantity",
    "total_price",
    "employee_sk",
    "customer_sk",
)
FEATURES = ("product_sk", "order_month", "employee_sk", "customer_sk", "total_price")
_MODEL_SCHEMA = make_schema(
    term=TEXT, coefficient=DOUBLE, feature_min=DOUBLE, feature_max=DOUBLE
)
_INTERCEPT = "intercept"


def observations(facts_df: DataFrame) -> DataFrame:
    """Aggregate order lines by product and month of the year across all years, dropping lines with missing values.

    ``employee_sk`` and ``customer_sk`` are the sums of those keys, computed as decimals to avoid bigint overflow.
    """
    required_columns = [
        "product_quantity",
        "product_listprice",
        "product_sk",
        "employee_sk",
        "customer_sk",
    ]
    complete_df = facts_df.dropna(subset=required_columns)
    return complete_df.groupBy(
        "product_sk", F.month("order_date").alias("order_month")
    ).agg(
        F.sum("product_quantity").alias("quantity"),
        revenue().alias("total_price"),
        *(exact_sum(key).alias(key) for key in ("employee_sk", "customer_sk")),
    )


def fit_and_score_holdout(
    observations_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``is_test`` and ``predicted_quantity``, fitting the feature scaling and the model on training rows only."""
    split_df = observations_df.withColumn(
        "is_test", REGRESSION_HOLDOUT.holds("product_sk", "order_month")
    )
    model = fit_linear(split_df.filter("NOT is_test"), features, "quantity")
    return split_df.withColumn("predicted_quantity", model.predict())


def compute_holdout_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with the ``mse`` and ``r2`` of the holdout rows from :func:`fit_and_score_holdout`."""
    return compute_regression_metrics(
        scored_df.filter("is_test"), "quantity", "predicted_quantity"
    )


def filter_first_products(scored_df: DataFrame, num_products: int) -> DataFrame:
    """Return the rows for the ``num_products`` lowest product keys, with a ``product_rank`` column."""
    # A product has at most 12 rows (one per month), so this limit includes every row of the requested products.
    first_rows_df = scored_df.orderBy("product_sk").limit(12 * num_products)
    ranked_df = first_rows_df.selectExpr(
        "*", "dense_rank() OVER (ORDER BY product_sk) AS product_rank"
    )
    return ranked_df.filter(ranked_df.product_rank <= num_products)


class DemandModelStore:
    """Persists a model in the ``demand_model`` table in ``base_dir``: one row per term, with feature scaling bounds."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = StoredTable(spark, f"{base_dir}/demand_model", _MODEL_SCHEMA)

    def save(self, model: LinearModel) -> None:
        """Save ``model``, overwriting any existing model."""
        feature_rows = [
            (name, weight, *model.bounds[name])
            for name, weight in model.coefficients.items()
        ]
        intercept_row = (_INTERCEPT, model.intercept, None, None)
        self.table.replace(
            create_literal_df(
                self.table.spark, [*feature_rows, intercept_row], _MODEL_SCHEMA
            )
        )

    def load(self) -> LinearModel:
        """Load the saved model."""
        rows_by_term = {row.term: row for row in self.table.read().collect()}
        return LinearModel(
            intercept=rows_by_term.pop(_INTERCEPT).coefficient,
            coefficients={name: row.coefficient for name, row in rows_by_term.items()},
            bounds={
                name: Bounds(row.feature_min, row.feature_max)
                for name, row in rows_by_term.items()
            },
        )


def backtest(
    facts_df: DataFrame, lags: Sequence[int] = (1, 12), test_months: int = 12
) -> DataFrame:
    """Forecast the last ``test_months`` calendar months from each product's quantities ``lags`` months earlier.

    A single model for all products is trained on the months before the test period. A product and month form an
    example if the product had sales in any of the lagged months; months without sales count as 0. Forecasts are
    null if the least-squares fit has no unique solution.
    """
    month_index = F.expr("year(order_date) * 12 + month(order_date) - 1").alias("month")
    grouped_sales = facts_df.dropna(subset=["product_sk", "product_quantity"]).groupBy(
        "product_sk", month_index
    )
    monthly_df = grouped_sales.agg(F.sum("product_quantity").alias("units"))
    # One row per product, with a map from month to units. The map size is bounded by the number of months.
    history_df = monthly_df.groupBy("product_sk").agg(
        F.expr("map_from_entries(collect_list((month, units))) AS units")
    )
    history_df = materialize(history_df, "sales-histories").withColumn(
        "months", F.map_keys("units")
    )
    first_month, last_month = (
        history_df.selectExpr("min(array_min(months))", "max(array_max(months))")
        .fillna(0)
        .first()
    )

    lag_features = {f"lag_{lag}": lag for lag in lags}
    target_months = F.concat(
        *(F.expr(f"transform(months, month -> month + {lag})") for lag in lags)
    )
    examples_df = (
        history_df.withColumn("month", F.explode(F.array_distinct(target_months)))
        .filter(F.col("month").between(first_month + max(lags), last_month))
        .selectExpr(
            "product_sk",
            "month",
            *(
                f"coalesce(units[month - {lag}], 0) AS {name}"
                for name, lag in {"quantity": 0, **lag_features}.items()
            ),
        )
    )
    is_test = examples_df.month > last_month - test_months
    model = fit_linear(examples_df.filter(~is_test), list(lag_features), "quantity")
    return examples_df.filter(is_test).select(
        "product_sk",
        F.expr("make_date(month DIV 12, month % 12 + 1, 1) AS order_month"),
        "quantity",
        F.when(F.lit(model.is_unique), model.predict()).alias("predicted_quantity"),
    )
