"""Product categories used by the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels of the season classifier. A category's code is its 1-based index in this list.
CODED_CATEGORIES = (
    "Clothes",
    "Accessories",
    "Dairy Products",
    "Grains/Cereals",
    "Produce",
    "Seafood",
    "Condiments",
    "Confections",
    "Beverages",
    "Meat/Poultry",
    "Bikes",
    "Components",
)


def normalize_category(category: Column) -> Column:
    """Standardize the category name across companies by mapping ``Clothing`` to ``Clothes``."""
    return F.when(category == "Clothing", "Clothes").otherwise(category)


def category_code(
    category: Column, categories: Sequence[str] = CODED_CATEGORIES
) -> Column:
    """Return the 1-based index of the normalized category in ``categories``, or null if it is not listed."""
    position = F.array_position(F.lit(list(categories)), normalize_category(category))
    return F.nullifzero(position).cast("int")
