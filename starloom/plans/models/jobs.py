"""Entry points for the model jobs. ``data_dir`` is a warehouse directory or contains a warehouse export.

``by_company`` treats the same customer or product id in different companies as separate entities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently, run_concurrently
from starloom.functions.categories import CODED_CATEGORIES
from starloom.functions.sampling import CLASSIFIER_HOLDOUT, REGRESSION_HOLDOUT
from starloom.operators.least_squares import (
    compute_correlations,
    fit_linear_precisely,
    evaluate_fit_per_group,
)
from starloom.plans.models import demand, segments
from starloom.plans.models.demand import DemandModelStore
from starloom.plans.models.seasons import (
    HoldoutEvaluation,
    SeasonTreeStore,
    SeasonExamples,
)
from starloom.plans.models.segments import SEGMENT_COUNT, SegmentModelStore
from starloom.plans.reports.customers import FEATURES, compute_customer_features
from starloom.sources.inputs import read_inputs
from starloom.sources.published import publish
from starloom.sources.scratch import materialize, resolve_output_dir
from starloom.sources.warehouse import read_facts, read_facts_and_products


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = SEGMENT_COUNT,
    by_company: bool = False,
) -> DataFrame:
    """Segment customers on unscaled features, where spending dominates frequency, and save the model."""
    customers = _materialize_customer_features(spark, data_dir, by_company)
    clustering = segments.fit_segments(customers, k, scaled=False)
    SegmentModelStore(spark, resolve_output_dir(spark, output_dir), scaled=False).save(
        clustering
    )
    return segments.assign_segments(customers, clustering).drop(
        "scaled_orders", "scaled_amount"
    )


def customer_clusters_scaled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = SEGMENT_COUNT,
    by_company: bool = False,
) -> DataFrame:
    """Segment customers on min-max scaled frequency and spending, and save the model."""
    customers = _materialize_customer_features(spark, data_dir, by_company)
    clustering = segments.fit_segments(customers, k)
    SegmentModelStore(spark, resolve_output_dir(spark, output_dir)).save(clustering)
    return segments.assign_segments(customers, clustering).drop(*FEATURES)


def cluster_centers(
    spark: SparkSession, data_dir: str, k: int = SEGMENT_COUNT, by_company: bool = False
) -> DataFrame:
    """Return the center and size of each customer segment, with and without feature scaling, for comparison."""
    customers = _materialize_customer_features(spark, data_dir, by_company)

    def compute_centers(scaled: bool) -> DataFrame:
        clusters = segments.build_cluster_table(
            spark, segments.fit_for_each_k(customers, [k], scaled)
        )
        return clusters.select(F.lit(scaled).alias("is_scaled"), "*").drop("k")

    unscaled_centers, scaled_centers = map_concurrently(
        spark, compute_centers, [False, True]
    ).values()
    return unscaled_centers.union(scaled_centers)


def customer_cluster_sweep(
    spark: SparkSession,
    data_dir: str,
    lowest_k: int = 2,
    highest_k: int = 10,
    by_company: bool = False,
) -> DataFrame:
    """Cluster customers for a range of k to help choose the number of segments.

    Any k greater than the number of distinct customer feature vectors is omitted.
    """
    models = segments.fit_for_each_k(
        _materialize_customer_features(spark, data_dir, by_company),
        range(lowest_k, highest_k + 1),
    )
    return segments.build_cluster_table(
        spark, {k: model for k, model in models.items() if len(model.clusters) == k}
    )


def assign_customers_to_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign the customers in the order extract to the saved segments, fitting a model only if none is saved."""
    store = SegmentModelStore(spark, resolve_output_dir(spark, output_dir))
    if not store.table.exists():
        store.save(
            segments.fit_segments(
                _materialize_customer_features(spark, data_dir, by_company=False)
            )
        )
    customers = segments.compute_features_from_extract(
        *read_inputs(spark, data_dir, "src_order", "src_order_line")
    )
    return segments.assign_segments(customers, store.load()).drop(*FEATURES)


def segment_category_mix(
    spark: SparkSession, data_dir: str, k: int = SEGMENT_COUNT
) -> DataFrame:
    """Return the customer count, line count and revenue per customer segment and product category."""
    facts, products = read_facts_and_products(spark, data_dir)
    customers = materialize(compute_customer_features(facts), "customer-features")
    return segments.compute_category_mix(
        facts, products, customers, segments.fit_segments(customers, k)
    )


def category_codes(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CODED_CATEGORIES,
    by_company: bool = False,
) -> DataFrame:
    """List the sold categories with their class codes, to identify those the classifier cannot label."""
    examples = SeasonExamples(
        *read_facts_and_products(spark, data_dir), categories, by_company
    )
    sold_categories = materialize(examples.sold_categories(), "sold-categories")
    return sold_categories.withColumn(
        "category_count", F.lit(sold_categories.count()).cast("bigint")
    )


def season_examples(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CODED_CATEGORIES,
    by_company: bool = False,
) -> DataFrame:
    """List the season classifier's weighted examples."""
    return SeasonExamples(
        *read_facts_and_products(spark, data_dir), categories, by_company
    ).rows()


def season_category_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] = CODED_CATEGORIES,
    by_company: bool = False,
) -> DataFrame:
    """Train a shallow decision tree to predict category from season, and evaluate it on the holdout set.

    Writes ``trial_tree``, ``trial_predictions`` and ``trial_confusion_matrix``. Returns the example counts,
    training weight and prediction for each season and category.
    """
    resolved_output_dir = resolve_output_dir(spark, output_dir)
    evaluation = HoldoutEvaluation(
        SeasonExamples(
            *read_facts_and_products(spark, data_dir), categories, by_company
        )
    )
    tables = {
        "trial_tree": evaluation.tree.to_table(spark),
        "trial_predictions": evaluation.predictions(),
        "trial_confusion_matrix": evaluation.confusion_matrix(),
    }
    map_concurrently(
        spark, lambda name: publish(tables[name], resolved_output_dir, name), tables
    )
    return evaluation.summary


def category_predictions(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CODED_CATEGORIES,
    by_company: bool = False,
) -> DataFrame:
    """List the actual and predicted category of each example in the season classifier's holdout set."""
    return HoldoutEvaluation(
        SeasonExamples(
            *read_facts_and_products(spark, data_dir), categories, by_company
        )
    ).predictions()


def category_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CODED_CATEGORIES,
    by_company: bool = False,
) -> DataFrame:
    """Compute the season classifier's confusion matrix on the holdout set."""
    return HoldoutEvaluation(
        SeasonExamples(
            *read_facts_and_products(spark, data_dir), categories, by_company
        )
    ).confusion_matrix()


def category_tree_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] = CODED_CATEGORIES,
    by_company: bool = False,
) -> DataFrame:
    """Fit the season tree on all examples, save it as ``season_tree``, and return it as a table of nodes."""
    store = SeasonTreeStore(spark, resolve_output_dir(spark, output_dir))
    store.save(
        SeasonExamples(
            *read_facts_and_products(spark, data_dir), categories, by_company
        ).fit_tree()
    )
    return store.table.read()


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deterministic 15% and 20% samples of the order lines as test sets."""
    return read_facts(spark, data_dir).select(
        "order_details_sk",
        CLASSIFIER_HOLDOUT.holds("order_details_sk").alias("is_test_15"),
        REGRESSION_HOLDOUT.holds("order_details_sk").alias("is_test_20"),
    )


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression input: quantity, revenue and summed surrogate keys per product and month of the year."""
    column_mapping = {
        "employee_sk": "employee_sk_sum",
        "customer_sk": "customer_sk_sum",
    }
    return _read_observations(spark, data_dir).withColumnsRenamed(column_mapping)


def demand_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each monthly demand column with the quantity sold."""
    return compute_correlations(
        _read_observations(spark, data_dir), demand.OBSERVATION_COLUMNS, "quantity"
    )


def demand_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = demand.FEATURES,
) -> DataFrame:
    """Fit monthly demand by least squares, score every row, and report MSE and R-squared on the 20% holdout set.

    Also writes ``demand_correlations``.
    """
    observations = _materialize_observations(spark, data_dir)
    predictions, _ = run_concurrently(
        spark,
        lambda: demand.fit_and_score_holdout(observations, features),
        lambda: publish(
            compute_correlations(observations, demand.OBSERVATION_COLUMNS, "quantity"),
            output_dir,
            "demand_correlations",
        ),
    )
    metrics = demand.compute_holdout_metrics(predictions).first()
    return predictions.select(
        "product_sk",
        "order_month",
        "quantity",
        "is_test",
        "predicted_quantity",
        F.lit(metrics.mse).cast("double").alias("test_mse"),
        F.lit(metrics.r2).cast("double").alias("test_r2"),
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, features: Sequence[str] = demand.FEATURES
) -> DataFrame:
    """Return only the demand regression's holdout metrics, for comparing choices of ``features``."""
    return demand.compute_holdout_metrics(
        demand.fit_and_score_holdout(
            _materialize_observations(spark, data_dir), features
        )
    )


def demand_actual_vs_predicted(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    features: Sequence[str] = demand.FEATURES,
) -> DataFrame:
    """Return actual and predicted monthly demand for the lowest product keys, using a model fitted on all products."""
    predictions = demand.filter_first_products(
        demand.fit_and_score_holdout(
            _materialize_observations(spark, data_dir), features
        ),
        count,
    )
    return predictions.select(
        "product_sk", "order_month", "product_rank", "quantity", "predicted_quantity"
    )


def demand_model_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = demand.FEATURES,
) -> DataFrame:
    """Fit monthly demand on all observations and save the model, with its scaling bounds, as ``demand_model``."""
    store = DemandModelStore(spark, resolve_output_dir(spark, output_dir))
    store.save(
        fit_linear_precisely(
            _materialize_observations(spark, data_dir), features, "quantity"
        )
    )
    return store.table.read()


def demand_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every product and month with the saved demand model, fitting a model only if none is saved."""
    store = DemandModelStore(spark, resolve_output_dir(spark, output_dir))
    observations = _read_observations(spark, data_dir)
    if not store.table.exists():
        observations = materialize(observations, "monthly-demand")
        store.save(fit_linear_precisely(observations, demand.FEATURES, "quantity"))
    return observations.select(
        "product_sk",
        "order_month",
        "quantity",
        store.load().predict().alias("predicted_quantity"),
    )


def demand_regression_by_category(
    spark: SparkSession,
    data_dir: str,
    min_observations: int = 30,
    features: Sequence[str] = demand.FEATURES,
) -> DataFrame:
    """Fit a monthly demand regression per product category and report each model's goodness of fit."""
    facts, products = read_facts_and_products(spark, data_dir)
    categories = products.select("product_sk", "product_category").dropna()
    observations = demand.observations(facts).join(categories, "product_sk")
    metrics = evaluate_fit_per_group(
        observations, "product_category", features, "quantity"
    )
    return metrics.filter(metrics.observations >= min_observations)


def demand_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    lags: Sequence[int] = (1, 12),
    test_months: int = 12,
) -> DataFrame:
    """Backtest per-product monthly quantity forecasts on the last ``test_months`` months, using only earlier data."""
    return demand.backtest(read_facts(spark, data_dir), lags, test_months)


def _materialize_customer_features(
    spark: SparkSession, data_dir: str, by_company: bool
) -> DataFrame:
    return materialize(
        compute_customer_features(read_facts(spark, data_dir), by_company),
        "customer-features",
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.observations(read_facts(spark, data_dir))


def _materialize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_read_observations(spark, data_dir), "monthly-demand")
