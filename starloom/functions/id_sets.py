"""Exact distinct counts of integer ids using 64-bit bitmaps.

Group by :func:`id_block` and aggregate with :func:`id_set`; the sum of the bitmaps' ``bit_count`` is the distinct
count. Consecutive ids, such as order ids, shuffle up to 64 times fewer rows than with ``distinct``, and sparse ids
shuffle no more. Bitmaps of the same block can be merged with ``bit_or``, so one aggregation serves several groupings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_block(column: str) -> Column:
    """Return the index of the block of 64 consecutive ids that contains the id, aliased as ``id_block``."""
    return F.shiftright(column, 6).alias("id_block")


def id_set(column: str) -> Column:
    """Aggregate the ids of one block into a bigint bitmap, aliased as ``id_set``."""
    return F.expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS id_set")
