import random

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from starloom.operators.decision_tree import DecisionTree
from tests.support import create_df


def create_histogram_df(spark, *bins):
    return create_df(spark, bins, "value int, code int, examples long, weight long")


def get_split_thresholds(tree):
    return {node.node_path: node.threshold for node in tree.nodes}


def test_predicts_class_by_weight_not_example_count(spark):
    (root,) = DecisionTree.fit(
        create_histogram_df(spark, (1, 1, 1, 9), (1, 2, 2, 2)), max_depth=2
    ).nodes
    assert (root.predicted_code, root.examples, root.weight) == (1, 3, 11)
    assert root.gini == pytest.approx(1 - (9 / 11) ** 2 - (2 / 11) ** 2)


def test_pure_nodes_are_leaves_and_thresholds_lie_between_observed_values(spark):
    tree = DecisionTree.fit(
        create_histogram_df(spark, (1, 5, 1, 1), (2, 5, 1, 1), (4, 6, 1, 1)),
        max_depth=2,
    )
    assert get_split_thresholds(tree) == {"root": 3.0, "L": None, "R": None}


def test_breaks_ties_by_lowest_threshold_and_class(spark):
    tree = DecisionTree.fit(
        create_histogram_df(
            spark, *((value, code, 1, 1) for value in range(4) for code in (8, 3))
        ),
        2,
    )
    assert get_split_thresholds(tree) == {
        "root": 0.5,
        "L": None,
        "R": 1.5,
        "RL": None,
        "RR": None,
    }
    assert {node.predicted_code for node in tree.nodes} == {3}


@pytest.mark.parametrize("seed", range(3))
def test_predictions_match_mllib(spark, seed):
    rng = random.Random(seed)
    histogram_df = create_histogram_df(
        spark,
        *(
            (value, code, 1, rng.randint(1, 1000))
            for value in range(6)
            for code in range(4)
        )
    )
    features_df = VectorAssembler(inputCols=["value"], outputCol="features").transform(
        histogram_df
    )
    scored_df = (
        DecisionTreeClassifier(labelCol="code", weightCol="weight", maxDepth=2)
        .fit(features_df)
        .transform(features_df)
    )
    assert scored_df.filter(
        DecisionTree.fit(histogram_df, max_depth=2).predict(scored_df.value)
        != scored_df.prediction
    ).isEmpty()


def test_table_serialization_round_trip(spark):
    tree = DecisionTree.fit(
        create_histogram_df(spark, (1, 5, 1, 3), (2, 6, 1, 1), (3, 7, 1, 1)),
        max_depth=2,
    )
    assert DecisionTree.from_table(tree.to_table(spark)) == tree
