"""Calendar periods of an order: year, reporting period and season."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_TIME = "all"

# Winter, spring and summer months, keyed by season code. Everything else defaults to autumn.
SEASON_MONTHS = {1: (12, 1, 2), 2: (3, 4, 5), 3: (6, 7, 8)}
AUTUMN = 4


def order_year() -> Column:
    """Return the year of ``order_date``, aliased as ``order_year``."""
    return F.year("order_date").alias("order_year")


def report_period(all_time: bool = True, yearly: bool = True) -> Column:
    """Return a row's reporting period: ``'all'``, its ``order_year`` as a string, or both, exploded into two rows."""
    all_time_period = F.lit(ALL_TIME)
    year_period = F.col("order_year").cast("string")
    if all_time and yearly:
        return F.explode(F.array(all_time_period, year_period))
    return year_period if yearly else all_time_period


def season(date: Column | str) -> Column:
    """Return the season code, from 1 (winter) to 4 (autumn). Null dates map to autumn."""
    month = F.month(date)
    season_cases = [
        F.when(month.isin(*months), code) for code, months in SEASON_MONTHS.items()
    ]
    return F.coalesce(*season_cases, F.lit(AUTUMN))
