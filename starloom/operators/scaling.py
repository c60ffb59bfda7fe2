"""Min-max scaling. Unlike MLlib's scaler it maps a constant feature to 0 and works on plain columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Bounds(NamedTuple):
    """The feature values that scale to 0 and 1. Values outside this range are not clipped."""

    low: float
    high: float

    @property
    def span(self) -> float:
        """The distance between the bounds."""
        return self.high - self.low

    def scale_value(self, value: float) -> float:
        """Scale a single value using the same formula as :meth:`scale`."""
        return (value - self.low) / self.span if self.span else 0.0

    def scale(self, column: str) -> Column:
        """Min-max scale a numeric column."""
        return (
            (F.col(column).cast("double") - self.low) / self.span
            if self.span
            else F.lit(0.0)
        )


IDENTITY_BOUNDS = Bounds(0.0, 1.0)


def compute_feature_bounds(df: DataFrame, features: Sequence[str]) -> dict[str, Bounds]:
    """Return the minimum and maximum of each feature; both are 0 if there are no rows."""
    min_max_row = df.selectExpr(
        *(f"array(double(min({name})), double(max({name})))" for name in features)
    ).first()
    return {
        name: Bounds(low or 0.0, high or 0.0)
        for name, (low, high) in zip(features, min_max_row)
    }
