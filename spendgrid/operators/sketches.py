"""Approximate aggregates with error bounds, computed in one scan using fixed-size sketches.

A plain aggregation would send every scan task's sketch to a single task, which means hundreds of
gigabytes for a very large table. These functions merge sketches from adjacent partitions first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from spendgrid.runtime.scratch import stage

# Allowed rank error of an approximate quantile, as a fraction of the group size.
DEFAULT_RANK_ERROR = 0.001

TASKS_PER_MERGE = 500

# The rank error of a KLL sketch of size k is below 3 / k with 99% confidence, and almost never
# reaches 8 / k (Karnin, Lang and Liberty, 2016).
_KLL_SIZE_FACTOR = 8
_MAX_KLL_SIZE = 65_535

# 2^16 HyperLogLog registers give a standard error of 0.4%.
_HLL_BITS = 16

# A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
_COUNTER_CAPACITY_FACTOR = 3.5


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate quantiles per group, returning one summary struct for each column.

    The ``n_values``, ``min_value`` and ``max_value`` fields are exact. For each of
    ``probabilities``, ``at`` holds an observed value whose rank is within ``rank_error`` of it.
    ``at`` is null if the column has no non-null values.
    """
    sketch_size = math.ceil(_KLL_SIZE_FACTOR / rank_error)
    if sketch_size > _MAX_KLL_SIZE:
        raise ValueError(
            f"no sketch keeps a rank error of {rank_error}; use exact quantiles"
        )
    partial_aggs = [
        expr(
            f"struct(count({name}) AS n, double(min({name})) AS low, double(max({name})) AS high,"
            f" kll_sketch_agg_double(double({name}), {sketch_size}) AS sketch) AS {name}"
        )
        for name in columns
    ]
    probabilities_sql = ", ".join(f"{p!r}D" for p in probabilities)
    final_aggs = [
        expr(
            f"struct(coalesce(sum({name}.n), 0) AS n_values, min({name}.low) AS min_value,"
            f" max({name}.high) AS max_value, if(sum({name}.n) > 0, kll_sketch_get_quantile_double("
            f"kll_merge_agg_double({name}.sketch, {sketch_size}), array({probabilities_sql})), NULL) AS at) AS {name}"
        )
        for name in columns
    ]
    return (
        _group_by_adjacent_partitions(df, by)
        .agg(*partial_aggs)
        .groupBy(*by)
        .agg(*final_aggs)
    )


def estimate_quartiles(
    df: DataFrame, group: str, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles, per group and column.

    Quartiles are within ``rank_error``. Combinations with no non-null values are omitted.
    """
    summaries_df = estimate_quantiles(
        df, columns, (0.25, 0.5, 0.75), rank_error, [group]
    )
    quartiles = [f"at[{i}] AS q{i + 1}" for i in range(3)]
    return (
        summaries_df.unpivot(group, list(columns), "column_name", "summary")
        .select(group, "column_name", "summary.*")
        .filter("n_values > 0")
        .selectExpr(
            group, "column_name", "n_values", "min_value", *quartiles, "max_value"
        )
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count (within 3%)."""
    partial_aggs, final_aggs = [], []
    for name in df.columns:
        # Hash the values first because the sketch does not support doubles or empty strings.
        sketch = (
            f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {_HLL_BITS})"
        )
        partial_aggs.append(
            expr(f"struct(count({name}) AS n, {sketch} AS sketch) AS {name}")
        )
        n_values = f"coalesce(sum({name}.n), 0)"
        estimate = f"hll_sketch_estimate(hll_union_agg({name}.sketch))"
        final_aggs.append(f"('{name}', {n_values}, least({estimate}, {n_values}))")
    return (
        _group_by_adjacent_partitions(df)
        .agg(*partial_aggs)
        .selectExpr(f"array({', '.join(final_aggs)}) AS entries")
        .selectExpr("inline(entries) AS (column_name, n_values, approx_distinct)")
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_share: float, count_error: float
) -> DataFrame:
    """Find all values in at least ``min_share`` of non-null rows, without counting the long tail.

    The error in ``approx_rows`` is at most ``count_error * total_rows``, and no value with a share
    below ``min_share - count_error`` is reported.
    """
    # Counts have two sources of error: the sketches themselves, and values missing from a partial
    # top-k list. Each gets a quarter of the error budget, leaving half to separate the two shares.
    top_k = math.ceil(4 / count_error) + 1
    n_counters = math.ceil(4 * _COUNTER_CAPACITY_FACTOR / count_error)
    top_k_agg = expr(f"approx_top_k({column}, {top_k}, {n_counters}) AS top")
    partial_top_k_df = stage(
        _group_by_adjacent_partitions(df).agg(top_k_agg, count(column).alias("n")),
        "top-values",
    )
    (n_rows,) = partial_top_k_df.selectExpr("coalesce(sum(n), 0)").first()
    return (
        partial_top_k_df.selectExpr(f"inline(top) AS ({column}, n)")
        .filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum("n").alias("approx_rows"))
        .filter(col("approx_rows") >= (min_share - count_error / 2) * n_rows)
        .withColumn("total_rows", lit(n_rows).cast("bigint"))
    )


def _group_by_adjacent_partitions(df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    partition_group = expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}")
    return df.withColumn("_tasks", partition_group).groupBy(*by, "_tasks")
