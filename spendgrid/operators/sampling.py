"""Exact-size random sampling without a full sort or shuffle.

A sample of ``k`` out of ``n`` rows is the ``k`` rows with the smallest keyed random draws. The
``k``-th smallest draw is very close to ``k / n``, so only the roughly ``sqrt(n)`` rows near that
value are sorted to find it (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
Each task can then select rows independently by comparing against that cutoff.
"""

import math
from collections.abc import Hashable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from spendgrid.functions.draws import KeyedRandom
from spendgrid.functions.numbers import look_up


class SampleQuota(NamedTuple):
    """A target sample size and the size of the population it is drawn from."""

    size: int
    population: int

    @property
    def neighbourhood(self) -> list[float]:
        """Lower and upper bounds on the cutoff, with a failure probability below 1e-20."""
        fraction = self.size / self.population
        margin = (10 * math.sqrt(self.size * (1 - fraction)) + 100) / self.population
        return [fraction - margin, fraction + margin]


def stratified_sample(
    df: DataFrame,
    rng: KeyedRandom,
    tag: str,
    stratum_col: str,
    quotas: Mapping[Hashable, SampleQuota],
) -> Column:
    """Return a filter condition that selects exactly the requested number of rows per stratum."""
    sort_key = _random_sort_key(rng, tag)
    cutoffs = _compute_cutoffs(
        df.select(col(stratum_col).alias("sample"), sort_key.alias("ticket")), quotas
    )
    return coalesce(sort_key <= look_up(cutoffs, col(stratum_col)), lit(False))


def independent_samples(
    df: DataFrame, rng: KeyedRandom, quotas: Mapping[str, SampleQuota]
) -> dict[str, Column]:
    """Return a filter condition per tag for an exact-size sample of all rows, in a single scan."""
    sort_keys = {tag: _random_sort_key(rng, tag) for tag in quotas}
    sort_key_map = map_from_arrays(lit(list(sort_keys)), array(*sort_keys.values()))
    cutoffs = _compute_cutoffs(
        df.select(explode(sort_key_map).alias("sample", "ticket")), quotas
    )
    return {
        tag: sort_keys[tag] <= cutoffs[tag] if tag in cutoffs else lit(False)
        for tag in quotas
    }


def _random_sort_key(rng: KeyedRandom, tag: str) -> Column:
    """Build a sort key from a uniform random draw, with the row key as a tiebreaker."""
    return struct(rng.uniform(tag).alias("draw"), col(rng.key).alias("key"))


def _compute_cutoffs(
    sort_keys_df: DataFrame, quotas: Mapping[Hashable, SampleQuota]
) -> dict[Hashable, Column]:
    """Return the largest selected sort key for each non-empty sample."""
    quotas = {name: quota for name, quota in quotas.items() if quota.size}
    if not quotas:
        return {}
    sample = col("sample")
    sample_size = look_up({name: quota.size for name, quota in quotas.items()}, sample)
    bounds = look_up(
        {name: quota.neighbourhood for name, quota in quotas.items()}, sample
    )

    # Rows below the lower bound only need counting, so group them under a null that sorts first.
    cutoff_rows = (
        sort_keys_df.filter(col("ticket.draw") <= bounds[1])
        .groupBy(
            sample, when(col("ticket.draw") >= bounds[0], col("ticket")).alias("ticket")
        )
        .count()
        .withColumn(
            "place", F.sum("count").over(Window.partitionBy(sample).orderBy("ticket"))
        )
        .filter((col("place") == sample_size) & col("ticket").isNotNull())
        .select("sample", "ticket.*")
        .collect()
    )
    if len(cutoff_rows) != len(quotas):
        raise ValueError(
            "cannot sample exactly: keys are repeated or a population size is wrong"
        )
    return {
        row.sample: struct(lit(row.draw).alias("draw"), lit(row.key).alias("key"))
        for row in cutoff_rows
    }
