"""Row numbers, lags and ranks for groups too large to sort in one task.

A window function processes each group in a single task. Here the rows are range-partitioned into
blocks, which also splits skewed groups. Each block is counted independently, and one total per
block is enough to convert positions within a block to global positions.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
)

from spendgrid.functions.numbers import double_literal
from spendgrid.operators.joins import join_lookup, join_null_safe
from spendgrid.operators.sketches import estimate_quantiles
from spendgrid.runtime.scratch import stage, stage_summary

# Columns with at most this many distinct values are ranked in one task and the ranks are broadcast.
MAX_BROADCAST_VALUES = 1_000_000


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
    size_as: str | None = None,
) -> DataFrame:
    """Add a one-based row number within each group, and the group size if ``size_as`` is set.

    ``order_by`` should be unique within a group; otherwise ties are numbered arbitrarily.
    """
    sort_keys = [*by, *order_by]
    blocks = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    return number_blocks(blocks, output_col, by, size_as)


def number_blocks(
    blocks: DataFrame,
    output_col: str,
    by: Sequence[str] = (),
    size_as: str | None = None,
) -> DataFrame:
    """Number rows that are already partitioned into ordered blocks, without shuffling them.

    ``_block`` orders the blocks of a group, and ``_serial`` is consecutive within a block. Both
    may depend on the partitioning, so they are staged before being read twice.
    """
    blocks = stage(blocks, "blocks")
    group_window = Window.partitionBy(*by)
    n_preceding = F.sum("_n").over(group_window.orderBy("_block")) - col("_n")
    offsets = (
        blocks.groupBy(*by, "_block")
        .agg(count("*").alias("_n"), F.min("_serial").alias("_first"))
        .select(
            *by,
            "_block",
            (n_preceding + 1 - col("_first")).alias("_offset"),
            *([F.sum("_n").over(group_window).alias(size_as)] if size_as else []),
        )
    )
    return (
        join_lookup(blocks, stage_summary(offsets, "offsets"), [*by, "_block"])
        .withColumn(output_col, col("_serial") + col("_offset"))
        .drop("_block", "_serial", "_offset")
    )


def with_lag(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Compute ``lag`` for groups of any size. ``lag_cols`` maps output columns to source columns."""
    numbered = number_rows(rows, [*by, *order_by], "_position")
    lagged = numbered.select(
        *by,
        (col("_position") + 1).alias("_position"),
        *[col(source_col).alias(name) for name, source_col in lag_cols.items()],
    )
    return join_null_safe(numbered, lagged, ["_position", *by], "left").drop(
        "_position"
    )


def with_running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum for each entry in ``amounts``. ``order_by`` must be unique."""
    partitioned = rows.withColumns(amounts).repartitionByRange(*order_by)
    blocks = stage(partitioned.withColumn("_block", spark_partition_id()), "blocks")
    block_totals = blocks.groupBy("_block").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    offset_exprs = {
        name: F.sum(name).over(Window.orderBy("_block")) - col(name) for name in amounts
    }
    offsets = block_totals.select(
        "_block",
        *[expr.alias(f"_before_{name}") for name, expr in offset_exprs.items()],
    )
    window = Window.partitionBy("_block").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = [
        (col(f"_before_{name}") + F.sum(name).over(window)).alias(name)
        for name in amounts
    ]
    with_offsets = join_lookup(blocks, stage_summary(offsets, "offsets"), ["_block"])
    return with_offsets.select(*rows.columns, *running_totals)


def with_running_count(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_through``, the inclusive cumulative sum of ``n_rows``, to per-group value counts."""
    partitioned = counts.repartitionByRange(*by, value_col).withColumn(
        "_block", spark_partition_id()
    )
    blocks = stage(partitioned, "blocks")
    block_keys = [*by, "_block"]
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            *block_keys, (_running_count(by, "_block") - col("n_rows")).alias("_offset")
        )
    )
    cumulative_count = col("_offset") + _running_count(block_keys, value_col)
    with_offsets = join_lookup(blocks, stage_summary(offsets, "offsets"), block_keys)
    return with_offsets.select(*counts.columns, cumulative_count.alias("n_through"))


def with_percentile_ranks(
    rows: DataFrame,
    ranked: Mapping[str, Column],
    max_broadcast: int = MAX_BROADCAST_VALUES,
    key: str | None = None,
) -> DataFrame:
    """Add a percentile rank column (100 * rank / non-null count) for each entry in ``ranked``.

    Ties get their average rank, and nulls stay null. Only distinct values are sorted, so skewed
    values add no cost. Each high-cardinality column requires a shuffle; passing a unique ``key``
    keeps the other columns out of those shuffles.
    """
    values = [value.cast("double") for value in ranked.values()]
    counts = stage(
        rows.select(posexplode(array(*values)).alias("_column", "_value"))
        .groupBy("_column", "_value")
        .agg(count("*").alias("n_rows")),
        "value-counts",
    )
    non_null_counts = counts.filter("_value IS NOT NULL")
    column_stats = dict(
        non_null_counts.groupBy("_column")
        .agg(struct(count("*"), F.sum("n_rows")))
        .collect()
    )

    shuffle_indices = {
        i for i, (n_distinct, _) in column_stats.items() if n_distinct > max_broadcast
    }
    needs_rejoin = key is not None and len(shuffle_indices) > 1
    original_df = rows
    columns = [key] if needs_rejoin else rows.columns
    if needs_rejoin:
        rows = rows.select(
            key, *[value.alias(f"_{i}") for i, value in enumerate(values)]
        )
        values = [col(f"_{i}") for i in range(len(values))]
    # Run the shuffle joins first, before the other rank columns widen the rows.
    for i, name in sorted(
        enumerate(ranked), key=lambda pair: pair[0] not in shuffle_indices
    ):
        n_distinct, n_values = column_stats.get(i, (0, 1))
        column_counts = non_null_counts.filter(f"_column = {i}")
        keyed = rows.withColumn("_value", values[i]).drop(f"_{i}")
        rank_sql = f"100 * (n_through - (n_rows - 1) / 2) / {n_values} AS `{name}`"
        if n_distinct <= max_broadcast:
            cumulative = column_counts.withColumn(
                "n_through", _running_count(["_column"], "_value")
            )
            rows = keyed.join(
                broadcast(cumulative.selectExpr("_value", rank_sql)), "_value", "left"
            )
        else:
            lookup = stage(
                with_running_count(column_counts, "_value").selectExpr(
                    "_value", rank_sql
                ),
                "ranks",
            )
            rows = join_lookup(
                keyed, lookup, ["_value"], key_counts=counts.filter(f"_column = {i}")
            )
    rows = rows.select(*columns, *ranked)
    return join_null_safe(original_df, rows, [key], "inner") if needs_rejoin else rows


def with_estimated_percentile_ranks(
    rows: DataFrame, ranked: Mapping[str, Column], max_error: float = 0.5
) -> DataFrame:
    """Approximate ``with_percentile_ranks`` to within ``max_error`` points without shuffling rows.

    One pass sketches each column as evenly spaced quantiles. Values are then ranked against the
    sketch instead of the full column; a frequent value occupies a proportional share of the sketch.
    """
    input_cols = {name: f"_{name}_value" for name in ranked}
    # Adding zero normalizes -0.0 to 0.0; the binary search below would treat them as distinct.
    rows = rows.withColumns(
        {input_cols[name]: value + 0.0 for name, value in ranked.items()}
    )
    n_points = math.ceil(100 / max_error)
    probabilities = [(i + 0.5) / n_points for i in range(n_points)]
    sketches = estimate_quantiles(
        rows, list(input_cols.values()), probabilities, max_error / 400
    ).first()

    for name, column in input_cols.items():
        if not sketches[column].n_values:
            rows = rows.withColumn(name, double_literal(None))
            continue
        splits, bucket_ranks = _rank_steps(
            sketches[column].at, sketches[column].n_values
        )
        ranks_sql = ", ".join(f"{rank!r}D" for rank in bucket_ranks)
        rows = Bucketizer(splits=splits, inputCol=column, outputCol=name).transform(
            rows
        )
        rows = rows.withColumn(name, F.expr(f"get(array({ranks_sql}), int(`{name}`))"))
    return rows.drop(*input_cols.values())


def _running_count(partition_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_rows").over(window)


def _rank_steps(
    points: Sequence[float], n_values: int
) -> tuple[list[float], list[float]]:
    """Return bucket splits and per-bucket percentile ranks. Each sketch value gets its own bucket."""
    upper_bounds = (math.nextafter(point, math.inf) for point in points)
    splits = sorted({-math.inf, *points, *upper_bounds, math.inf})
    bucket_ranks = []
    for split in splits[:-1]:
        fraction = (bisect_left(points, split) + bisect_right(points, split)) / (
            2 * len(points)
        )
        bucket_ranks.append(min(100 * fraction + 50 / n_values, 100.0))
    return splits, bucket_ranks
