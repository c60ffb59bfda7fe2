"""Correlation and unregularized least squares, computed from a single-pass covariance aggregation.

MLlib's ``LinearRegression`` falls back on an iterative solver when features are collinear, and needs a
separate fit for every group. Solving from the covariance matrix gives one exact solution in both cases.

A few extreme outliers, such as best sellers, make the columns nearly collinear, so the covariances lose precision.
This barely affects predictions. When the output is coefficients or error metrics, a second pass uses the residuals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.scaling import Bounds
from starloom.sources.scratch import materialize

# A feature is treated as collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a coefficient for each feature after min-max scaling by ``bounds``.

    ``is_unique`` is false if other coefficients fit equally well. Without training rows the intercept is None.
    """

    intercept: float | None
    coefficients: Mapping[str, float]
    bounds: Mapping[str, Bounds]
    is_unique: bool = True

    def predict(self) -> Column:
        """Return the prediction expression for rows that have all the features."""
        terms = (
            self.bounds[name].scale(name) * weight
            for name, weight in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept).cast("double"))


def _covariance(left: str, right: str) -> str:
    """Build the covariance SQL. It yields exactly 0 if either column is constant, avoiding rounding error in merges."""
    covariance = f"var_pop({left})" if left == right else f"covar_pop({left}, {right})"
    return f"if(min({left}) < max({left}) AND min({right}) < max({right}), {covariance}, 0)"


def compute_correlations(
    rows: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ``feature`` with the target; null where either is constant."""
    stddev_exprs = {
        name: f"sqrt({_covariance(name, name)})" for name in {*columns, target}
    }
    correlation_exprs = [
        f"try_divide({_covariance(name, target)}, {stddev_exprs[name]} * {stddev_exprs[target]}) AS {name}"
        for name in columns
    ]
    return rows.selectExpr(*correlation_exprs).unpivot(
        [], list(columns), "feature", "correlation"
    )


def fit_linear(rows: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """Regress ``target`` on the features, min-max scaled by their bounds in ``rows``. Values must not be null.

    If the fit is not unique, return the minimum-norm solution, so a constant feature gets a coefficient of 0.
    """
    columns = [*features, target]
    stats_df = rows.select(*(F.col(name).cast("double") for name in columns)).agg(
        F.array(*map(F.min, columns)),
        F.array(*map(F.max, columns)),
        F.array(*(F.sum(name) / F.nullifzero(F.count("*")) for name in columns)),
        F.array(
            *(
                F.expr(_covariance(*pair))
                for pair in combinations_with_replacement(columns, 2)
            )
        ),
    )
    mins, maxes, (*means, target_mean), upper_triangle = stats_df.first()
    if target_mean is None:
        return LinearModel(
            None,
            dict.fromkeys(features, 0.0),
            dict.fromkeys(features, Bounds(0.0, 0.0)),
            False,
        )

    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    bounds = {name: Bounds(low, high) for name, low, high in zip(features, mins, maxes)}
    weights, rank = _solve_min_norm(
        covariance,
        np.array([feature_bounds.span for feature_bounds in bounds.values()]),
    )
    scaled_means = [
        feature_bounds.scale_value(mean)
        for feature_bounds, mean in zip(bounds.values(), means)
    ]
    intercept = target_mean - float(weights @ scaled_means)
    return LinearModel(
        intercept,
        dict(zip(features, weights.tolist())),
        bounds,
        is_unique=rank == len(features),
    )


def fit_linear_precisely(
    rows: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Run :func:`fit_linear`, then apply one step of iterative refinement by fitting the residuals."""
    initial = fit_linear(rows, features, target)
    if initial.intercept is None:
        return initial
    correction = fit_linear(
        rows.withColumn(target, F.col(target) - initial.predict()), features, target
    )
    coefficients = {
        name: initial.coefficients[name] + correction.coefficients[name]
        for name in features
    }
    return replace(
        initial,
        intercept=initial.intercept + correction.intercept,
        coefficients=coefficients,
    )


def _solve_min_norm(
    covariance: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the minimum-norm coefficients of the scaled features and the rank. The target is the last column."""
    nonconstant = np.flatnonzero(spans)
    stddevs = np.sqrt(covariance.diagonal()[nonconstant])
    # Decompose the correlation matrix so that the collinearity check is independent of the features' units.
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[np.ix_(nonconstant, nonconstant)] / np.outer(stddevs, stddevs)
    )
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    projections = eigenvectors.T @ (covariance[nonconstant, -1] / stddevs)
    scaled_eigenvectors = eigenvectors * (spans[nonconstant] / stddevs)[:, None]
    solution = scaled_eigenvectors[:, is_nonzero] @ (
        projections[is_nonzero] / eigenvalues[is_nonzero]
    )
    null_space = scaled_eigenvectors[:, ~is_nonzero]
    weights = np.zeros(len(spans))
    weights[nonconstant] = solution - null_space @ np.linalg.pinv(null_space) @ solution
    return weights, int(is_nonzero.sum())


def evaluate_fit_per_group(
    rows: DataFrame, group_key: str, features: Sequence[str], target: str
) -> DataFrame:
    """Fit each group and return its ``observations``, ``mse`` and ``r2``. Scales to any number and size of groups."""
    numeric_df = rows.select(
        group_key, *(F.col(name).cast("double") for name in [*features, target])
    )
    numeric_df = materialize(numeric_df, "observations")
    weights_df = materialize(
        _fit_weights_per_group(numeric_df, group_key, [*features, target]),
        "group-weights",
    )
    residual = F.col(target) - sum(
        F.col(name) * F.col(f"weight_{i}") for i, name in enumerate(features)
    )
    grouped = lookup_join(numeric_df, weights_df, [group_key], "inner").groupBy(
        group_key
    )
    return grouped.agg(
        F.count("*").alias("observations"),
        F.var_pop(residual).alias("mse"),
        (
            1 - F.try_divide(F.var_pop(residual), F.expr(_covariance(target, target)))
        ).alias("r2"),
    )


def _fit_weights_per_group(
    rows: DataFrame, group_key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each group's ``weight_<i>`` for predicting the last column, by Gaussian elimination on its covariances.

    A feature with no residual variance (constant or collinear) is skipped and gets a weight of 0.
    """
    target_idx = len(columns) - 1
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    equations_df = rows.groupBy(group_key).agg(
        *(
            F.expr(f"{_covariance(name, name)} AS variance_{i}")
            for i, name in enumerate(columns)
        ),
        *(
            F.expr(f"{_covariance(columns[i], columns[j])} AS cov_{i}_{j}")
            for i, j in index_pairs
        ),
    )

    def divide_by_pivot(numerator: str, step: int) -> Column:
        pivot = f"cov_{step}_{step}"
        return F.expr(
            f"if({pivot} > {_COLLINEARITY_TOLERANCE} * variance_{step}, ({numerator}) / {pivot}, 0)"
        )

    for step in range(target_idx):
        elimination_terms = {
            f"cov_{i}_{j}": divide_by_pivot(f"cov_{step}_{i} * cov_{step}_{j}", step)
            for i, j in index_pairs
            if i > step
        }
        equations_df = equations_df.withColumns(
            {name: F.col(name) - term for name, term in elimination_terms.items()}
        )
    for step in reversed(range(target_idx)):
        solved_terms = "".join(
            f" - cov_{step}_{j} * weight_{j}" for j in range(step + 1, target_idx)
        )
        equations_df = equations_df.withColumn(
            f"weight_{step}",
            divide_by_pivot(f"cov_{step}_{target_idx}{solved_terms}", step),
        )
    return equations_df.select(
        group_key, *(f"weight_{step}" for step in range(target_idx))
    )


def compute_regression_metrics(
    rows: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with mean squared error ``mse`` and coefficient of determination ``r2``; null if undefined."""
    mse = f"avg(pow({label_col} - {prediction_col}, 2))"
    return rows.selectExpr(
        f"{mse} AS mse",
        f"1 - try_divide({mse}, {_covariance(label_col, label_col)}) AS r2",
    )
