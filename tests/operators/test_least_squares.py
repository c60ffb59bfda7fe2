import numpy as np
import pandas as pd
import pytest

from starloom.operators.least_squares import (
    compute_correlations,
    fit_linear,
    fit_linear_precisely,
    evaluate_fit_per_group,
    compute_regression_metrics,
)
from tests.support import collect_sorted_rows

FEATURES = ["a", "b", "c"]


def observations(third_feature, count=60):
    rng = np.random.default_rng(count)
    pdf = pd.DataFrame(
        {"a": rng.integers(0, 12, count), "b": rng.integers(10**9, 10**10, count)}
    )
    pdf["c"] = {
        "free": rng.normal(size=count),
        "constant": 0.1,
        "dependent": 3.0 * pdf.a + 7,
    }[third_feature]
    return pdf.assign(y=2 * pdf.a - pdf.b / 10**9 + rng.normal(size=count))


def fit_numpy_least_squares(pdf):
    """Return the minimum-norm least-squares coefficients of the min-max scaled features, and the fitted values."""
    features = pdf[FEATURES]
    scaled = ((features - features.min()) / (features.max() - features.min())).fillna(0)
    centred = scaled - scaled.mean()
    coefficients = np.linalg.lstsq(centred, pdf.y - pdf.y.mean(), rcond=1e-9)[0]
    return coefficients, centred @ coefficients + pdf.y.mean()


@pytest.mark.parametrize(
    ("third_feature", "count", "is_unique"),
    [
        ("free", 60, True),
        ("constant", 60, False),
        ("dependent", 60, False),
        ("free", 3, False),
        ("free", 1, False),
    ],
)
@pytest.mark.parametrize("fit", [fit_linear, fit_linear_precisely])
def test_fit_matches_numpy(spark, fit, third_feature, count, is_unique):
    pdf = observations(third_feature, count)
    df = spark.createDataFrame(pdf)
    model = fit(df, FEATURES, "y")
    coefficients, fitted = fit_numpy_least_squares(pdf)
    assert list(model.coefficients.values()) == pytest.approx(coefficients, abs=1e-7)
    assert [
        value for (value,) in df.select(model.predict()).collect()
    ] == pytest.approx(list(fitted), abs=1e-7)
    assert model.is_unique == is_unique


def test_model_fitted_on_empty_input_predicts_null(spark):
    df = spark.createDataFrame(observations("free", 1))
    assert collect_sorted_rows(
        df.select(fit_linear(df.limit(0), FEATURES, "y").predict())
    ) == [(None,)]


def test_groups_are_fitted_independently(spark):
    groups = {
        kind: observations(kind, 40 + i)
        for i, kind in enumerate(["free", "constant", "dependent"])
    }
    df = spark.createDataFrame(
        pd.concat(pdf.assign(kind=kind) for kind, pdf in groups.items())
    )
    metrics = {
        row.kind: row[1:]
        for row in evaluate_fit_per_group(df, "kind", FEATURES, "y").collect()
    }
    for kind, pdf in groups.items():
        mse = ((pdf.y - fit_numpy_least_squares(pdf)[1]) ** 2).mean()
        assert metrics[kind] == pytest.approx(
            (len(pdf), mse, 1 - mse / pdf.y.var(ddof=0))
        )


def test_fit_is_numerically_stable_with_large_outliers(spark):
    rng = np.random.default_rng(0)
    line_counts = np.concatenate([rng.integers(1, 9, 200), [3 * 10**6, 10**6]])
    pdf = pd.DataFrame(
        {
            name: line_counts * 3.0 + rng.normal(size=len(line_counts)) * 5
            for name in [*FEATURES, "y"]
        }
    )
    df = spark.createDataFrame(pdf.assign(kind="all"))
    coefficients, fitted = fit_numpy_least_squares(pdf)
    model = fit_linear_precisely(df, FEATURES, "y")
    assert list(model.coefficients.values()) == pytest.approx(coefficients, rel=1e-8)
    metrics = evaluate_fit_per_group(df, "kind", FEATURES, "y").first()
    assert metrics.mse == pytest.approx(((pdf.y - fitted) ** 2).mean(), rel=1e-8)


def test_constant_column_has_null_correlation(spark):
    pdf = observations("constant")
    correlations = dict(
        compute_correlations(
            spark.createDataFrame(pdf), [*FEATURES, "y"], "y"
        ).collect()
    )
    assert correlations == pytest.approx(
        {"a": pdf.a.corr(pdf.y), "b": pdf.b.corr(pdf.y), "c": None, "y": 1}
    )


def test_computes_regression_metrics(spark):
    df = spark.createDataFrame([(1, 2.0), (5, 5.0)], "actual long, predicted double")
    assert collect_sorted_rows(
        compute_regression_metrics(df, "actual", "predicted")
    ) == [(0.5, 0.875)]
    assert collect_sorted_rows(
        compute_regression_metrics(df.where("actual = 1"), "actual", "predicted")
    ) == [(1.0, None)]
    assert collect_sorted_rows(
        compute_regression_metrics(df.limit(0), "actual", "predicted")
    ) == [(None, None)]
