"""Deterministic hash-based row sampling."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_RANDOM_BITS = 53


def uniform_hash(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )


class HashSampler(NamedTuple):
    """A seeded, unstratified sampler that selects the fraction ``share`` of all keys.

    Membership depends only on a hash of the seed and the key. It is unaffected by row order, partitioning, task
    retries or newly added rows, so a held-out row never leaks into a later training set.
    """

    share: float
    seed: int

    def holds(self, *key_columns: Column | str) -> Column:
        """Return whether the key is in the sample; never null."""
        return uniform_hash(self.seed, *key_columns) < self.share


# Test splits for the two supervised models.
CLASSIFIER_HOLDOUT = HashSampler(share=0.15, seed=404)
REGRESSION_HOLDOUT = HashSampler(share=0.20, seed=42)
