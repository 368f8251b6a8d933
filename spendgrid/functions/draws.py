"""Deterministic random values derived from a seed, a tag and the row key.

``rand(seed)`` depends on partitioning and row order, so its values change on a task retry or a
cluster resize. These values are always reproducible. Different tags give independent samples.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

DEFAULT_SEED = 42

_UNIFORM_BITS = 52


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random number generator for rows identified by the ``key`` column."""

    key: str
    seed: int = DEFAULT_SEED

    def uniform(self, tag: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        hashed = xxhash64(lit(f"{self.seed}:{tag}"), self.key)
        return (
            shiftrightunsigned(hashed, 64 - _UNIFORM_BITS) + 0.5
        ) / 2.0**_UNIFORM_BITS

    def normal(self, tag: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(-2.0 * log(self.uniform(f"{tag}:radius")))
        return radius * cos(math.tau * self.uniform(f"{tag}:angle"))
