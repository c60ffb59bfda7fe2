"""Decision tree classifier that predicts product category from season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.categories import (
    CODED_CATEGORIES,
    category_code,
    normalize_category,
)
from starloom.functions.measures import total
from starloom.functions.periods import season
from starloom.functions.sampling import CLASSIFIER_HOLDOUT
from starloom.operators.decision_tree import NODE_SCHEMA, DecisionTree
from starloom.operators.joins import fan_out_join
from starloom.schemas import INT, make_schema, id_key_columns
from starloom.sources.inputs import create_literal_df
from starloom.sources.scratch import materialize
from starloom.sources.stored_table import StoredTable

TREE_DEPTH = 2


class SeasonExamples:
    """Order lines joined to products on product id, labeled by the category's 1-based position in ``categories``.

    Unless ``by_company`` is set, a line whose product id is shared by several companies matches all their products.
    """

    def __init__(
        self,
        facts: DataFrame,
        products: DataFrame,
        categories: Sequence[str] = CODED_CATEGORIES,
        by_company: bool = False,
    ) -> None:
        self.codes = list(range(1, len(categories) + 1))
        self._key = id_key_columns("product_productid", by_company)
        self._lines = facts.select(
            "order_details_sk",
            *self._key,
            season("order_date").alias("season"),
            F.col("product_quantity").alias("weight"),
        )
        self._products = products.withColumnRenamed("product_source", "source").select(
            *self._key,
            F.col("product_sk").alias("matched_product_sk"),
            normalize_category(products.product_category).alias("category"),
            category_code(products.product_category, categories).alias("category_code"),
        )
        self._sales = self._lines.filter("weight > 0")
        self._coded_products = self._products.filter("category_code IS NOT NULL").drop(
            "category"
        )

    def sold_categories(self) -> DataFrame:
        """Return each category found on an order line, with its class code (if any) and line-product pair count."""
        line_counts = self._lines.groupBy(*self._key).agg(F.count("*").alias("lines"))
        product_counts = (
            self._products.filter("category IS NOT NULL")
            .groupBy(*self._key, "category", "category_code")
            .count()
        )
        by_category = product_counts.join(line_counts, self._key).groupBy(
            "category", "category_code"
        )
        return by_category.agg(F.expr("sum(lines * count) AS pair_count"))

    def rows(self) -> DataFrame:
        """Return one example per sale and labeled product: ``season``, ``category_code`` and units as ``weight``."""
        pairs = fan_out_join(self._sales, self._coded_products, self._key)
        return pairs.select(
            "order_details_sk",
            "matched_product_sk",
            "season",
            "category_code",
            "weight",
        )

    def fit_tree(self) -> DecisionTree:
        """Fit a tree on all :meth:`rows`. Both sides of the join are pre-aggregated to avoid building the examples."""
        sales = self._sales.groupBy(*self._key, "season")
        sales = sales.agg(F.count("*").alias("lines"), F.sum("weight").alias("units"))
        product_counts = self._coded_products.groupBy(
            *self._key, "category_code"
        ).count()
        bins = sales.join(product_counts, self._key).groupBy("season", "category_code")
        return DecisionTree.fit(
            bins.agg(F.expr("sum(lines * count)"), F.expr("sum(units * count)")),
            TREE_DEPTH,
        )


class SeasonTreeStore:
    """Persists a decision tree as the ``season_tree`` table in ``output_dir``, with one row per node."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = StoredTable(spark, f"{output_dir}/season_tree", NODE_SCHEMA)

    def save(self, tree: DecisionTree) -> None:
        """Save ``tree``, overwriting any existing model."""
        self.table.replace(tree.to_table(self.table.spark))

    def load(self) -> DecisionTree:
        """Load the saved tree."""
        return DecisionTree.from_table(self.table.read())


class HoldoutEvaluation:
    """Fits ``tree`` on 85% of the examples and exposes a train/test ``summary`` per season and class."""

    def __init__(self, examples: SeasonExamples) -> None:
        self._codes = examples.codes
        is_test = CLASSIFIER_HOLDOUT.holds("order_details_sk", "matched_product_sk")
        self._examples = examples.rows().withColumn("is_test", is_test)
        bins = self._examples.groupBy("season", "category_code").agg(
            F.count("*").alias("examples"),
            F.sum("weight").alias("units"),
            F.count_if("is_test").alias("test_examples"),
            F.expr("sum(if(is_test, 0, weight)) AS train_units"),
        )
        bins = materialize(bins, "season-histogram")
        train_bins = bins.selectExpr(
            "season", "category_code", "examples - test_examples", "train_units"
        )
        self.tree = DecisionTree.fit(train_bins.filter("train_units > 0"), TREE_DEPTH)
        self.summary = bins.withColumn("predicted_code", self.tree.predict(bins.season))

    def predictions(self) -> DataFrame:
        """Return each holdout example with its ``actual_code`` and ``predicted_code``."""
        test_examples = (
            self._examples.filter("is_test")
            .drop("is_test")
            .withColumnRenamed("category_code", "actual_code")
        )
        return test_examples.withColumn(
            "predicted_code", self.tree.predict(test_examples.season)
        )

    def confusion_matrix(self) -> DataFrame:
        """Return the unweighted count of holdout examples for every combination of actual and predicted class."""
        predicted_code = F.explode(F.lit(self._codes)).alias("predicted_code")
        classes = create_literal_df(
            self.summary.sparkSession,
            [(code,) for code in self._codes],
            make_schema(actual_code=INT),
        )
        bins = self.summary.withColumnsRenamed(
            {"category_code": "actual_code", "predicted_code": "answer"}
        )
        return (
            classes.join(bins, "actual_code", "left")
            .select("*", predicted_code)
            .groupBy("actual_code", "predicted_code")
            .agg(
                F.expr(
                    "sum(if(answer = predicted_code, test_examples, 0)) AS test_examples"
                ),
                total("examples").alias("class_examples"),
            )
        )
