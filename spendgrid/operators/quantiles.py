"""Exact quantiles for tables and groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. Here a task buffers at
most ``MAX_BUFFERED_VALUES`` per quantile. For larger groups, histograms first narrow the search to
a bracket (a lower and upper bound) around the target position. Each pass is a scan that shuffles
only bucket counts and shrinks the bracket by a factor of a few thousand. Values outside the final
bracket are only counted, and just the few inside it are sorted.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode

from spendgrid.functions.numbers import double_literal
from spendgrid.operators.joins import join_lookup
from spendgrid.operators.sketches import estimate_quantiles
from spendgrid.runtime.scratch import stage_summary
from spendgrid.runtime.sizing import has_at_most_rows

MAX_BUFFERED_VALUES = 250_000

_BUCKETS_PER_BRACKET = 4096
_BUCKETS_PER_DOUBLING = 256
_SMALLEST_EXPONENT = -1075


class Quantile(NamedTuple):
    """A quantile of a column's non-null values, given by probability ``p`` or zero-based ``rank``."""

    column: str
    p: float = 0.5
    rank: int | None = None

    def position(self, n: str) -> str:
        """Return SQL for the quantile's zero-based position among ``n`` values."""
        return f"({self.p!r}D * ({n} - 1))" if self.rank is None else f"({self.rank}D)"

    @property
    def value(self) -> str:
        """SQL that casts the column to double."""
        return f"double(`{self.column}`)"


def table_quantiles(
    df: DataFrame, quantiles: Sequence[Quantile], rank_error: float | None = None
) -> list[float | None]:
    """Compute quantiles over the whole table, with ``None`` for an empty or all-null column.

    Results are exact unless ``rank_error`` is set, which approximates them in a single scan.
    """
    if not quantiles:
        return []
    if rank_error is None:
        named_quantiles = {f"q{i}": quantile for i, quantile in enumerate(quantiles)}
        return list(aggregate_quantiles(df, named_quantiles).first())
    columns = sorted({q.column for q in quantiles})
    probabilities = sorted({q.p for q in quantiles})
    sketches = estimate_quantiles(df, columns, probabilities, rank_error).first()
    return [
        (
            sketches[q.column].at[probabilities.index(q.p)]
            if sketches[q.column].at
            else None
        )
        for q in quantiles
    ]


def medians(
    df: DataFrame, columns: Sequence[str], rank_error: float | None = None
) -> dict[str, float | None]:
    """Compute the median of each column using ``table_quantiles``."""
    values = table_quantiles(df, [Quantile(name) for name in columns], rank_error)
    return dict(zip(columns, values, strict=True))


def median_filled_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return a column's median followed by its quantiles after median imputation, in one search.

    Imputation inserts a known number of copies of the median, so it only shifts the upper ranks.
    """
    n_rows, n_values = df.agg(count("*"), count(column)).first()
    if not n_values:
        return [None] * (1 + len(probabilities))
    median = Quantile(column)
    n_imputed = n_rows - n_values

    def to_source_quantile(rank: int) -> Quantile:
        if n_values // 2 <= rank < n_values // 2 + n_imputed:
            return median
        return Quantile(column, rank=rank if rank < n_values // 2 else rank - n_imputed)

    positions = [p * (n_rows - 1) for p in probabilities]
    bounds = [
        (to_source_quantile(math.floor(pos)), to_source_quantile(math.ceil(pos)))
        for pos in positions
    ]
    specs = list(dict.fromkeys(chain([median], *bounds)))
    values = dict(zip(specs, table_quantiles(df, specs), strict=True))

    def interpolate(lower: float, upper: float, fraction: float) -> float:
        return lower if lower == upper else (1 - fraction) * lower + fraction * upper

    pairs = zip(positions, bounds, strict=True)
    return [
        values[median],
        *[
            interpolate(values[low], values[high], pos % 1)
            for pos, (low, high) in pairs
        ],
    ]


def aggregate_quantiles(
    df: DataFrame,
    quantiles: Mapping[str, Quantile],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    max_buffered: int = MAX_BUFFERED_VALUES,
) -> DataFrame:
    """Compute the named quantiles, as doubles, and the ``also`` aggregates for each ``by`` group.

    Quantiles are linearly interpolated at the zero-based position ``p * (n - 1)``. ``df`` is
    scanned more than once and should be cheap to read.
    """
    specs = list(quantiles.values())
    if has_at_most_rows(df, max_buffered):
        buffers = [_unbracketed_content(quantile) for quantile in specs]
    else:
        df = _with_bracket_membership(
            _with_brackets(df, specs, by, max_buffered), specs
        )
        buffers = [_bracket_content(i) for i in range(len(specs))]
    agg_exprs = [
        buffer.alias(name) for buffer, name in zip(buffers, quantiles, strict=True)
    ]
    buffered = df.groupBy(*by).agg(*agg_exprs, *also)
    return buffered.withColumns(
        {name: _interpolate(name, q) for name, q in quantiles.items()}
    )


def interpolation_sql(
    quantile: Quantile, n: str, value_at: Callable[[str], str]
) -> str:
    """Build SQL for a quantile of ``n`` values, given SQL for the value at a zero-based rank."""
    position = quantile.position(n)
    lower = value_at(f"floor{position}")
    upper = value_at(f"ceil{position}")
    fraction = f"({position} - floor{position})"
    return f"if({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"


def _unbracketed_content(quantile: Quantile) -> Column:
    """Build the ``_bracket_content`` struct for a table small enough to buffer in full."""
    value = quantile.value
    return expr(
        f"struct(count({value}) AS n, 0L AS n_low, double(NULL) AS low, double(NULL) AS high,"
        f" sort_array(collect_list({value})) AS inside)"
    )


def _with_bracket_membership(
    bracketed: DataFrame, quantiles: Sequence[Quantile]
) -> DataFrame:
    """For each quantile, add the ``_is_low_<i>`` flag and ``_inside_<i>``, the value to buffer."""
    exprs = []
    for i, quantile in enumerate(quantiles):
        value = quantile.value
        low = f"_low_{i}"
        high = f"_high_{i}"
        exprs.append(f"{value} <= coalesce({low}, double('-inf')) AS _is_low_{i}")
        exprs.append(
            f"if({value} <= {low} OR {value} >= {high}, NULL, {value}) AS _inside_{i}"
        )
    return bracketed.selectExpr("*", *exprs)


def _bracket_content(i: int) -> Column:
    """Aggregate a bracket's bounds, the count up to its lower bound, and the values inside it."""
    return expr(
        f"struct(count(_is_low_{i}) AS n, count_if(_is_low_{i}) AS n_low, first(_low_{i}) AS low,"
        f" first(_high_{i}) AS high, sort_array(collect_list(_inside_{i})) AS inside)"
    )


def _interpolate(buffer_col: str, quantile: Quantile) -> Column:
    def value_at(rank: str) -> str:
        buffered_value = f"get({buffer_col}.inside, int({rank} - {buffer_col}.n_low))"
        return f"if({rank} < {buffer_col}.n_low, {buffer_col}.low, coalesce({buffered_value}, {buffer_col}.high))"

    return expr(interpolation_sql(quantile, f"{buffer_col}.n", value_at))


def _with_brackets(
    df: DataFrame, quantiles: Sequence[Quantile], by: Sequence[str], max_buffered: int
) -> DataFrame:
    """Add ``_low_<i>`` and ``_high_<i>`` bounds per quantile; null for groups that fit the buffer."""
    bound_cols = [
        f"_{bound}_{i}" for i in range(len(quantiles)) for bound in ("low", "high")
    ]
    null_bounds = dict.fromkeys(bound_cols, double_literal(None))

    if not by:
        bracketed = df.withColumns(null_bounds)
        n_candidates = float("inf")
        while n_candidates > max_buffered:
            brackets = _narrow_brackets(bracketed, quantiles, by).first()
            bracketed = df.withColumns(
                {name: double_literal(brackets[name]) for name in bound_cols}
            )
            n_candidates = brackets["_undecided"] or 0
        return bracketed

    group_sizes = df.groupBy(*by).agg(count("*").alias("n_rows"))
    large_groups = stage_summary(
        group_sizes.filter(col("n_rows") > max_buffered), "large-groups"
    )
    brackets = large_groups.withColumnRenamed("n_rows", "_undecided").withColumns(
        null_bounds
    )
    while not brackets.filter(col("_undecided") > max_buffered).isEmpty():
        bracketed = join_lookup(df, brackets, by, "inner", key_counts=large_groups)
        brackets = stage_summary(_narrow_brackets(bracketed, quantiles, by), "brackets")
    return join_lookup(df, brackets, by, key_counts=large_groups)


def _narrow_brackets(
    bracketed: DataFrame, quantiles: Sequence[Quantile], by: Sequence[str]
) -> DataFrame:
    """Narrow each group's brackets with one histogram pass.

    ``_undecided`` is the largest candidate count in any of the group's brackets. A bracket whose
    values are all equal counts as zero.
    """
    low_cols, high_cols = (
        [f"_{bound}_{i}" for i in range(len(quantiles))] for bound in ("low", "high")
    )
    arrays = {
        "_values": [q.value for q in quantiles],
        "_lows": low_cols,
        "_highs": high_cols,
    }
    histogram = (
        bracketed.select(
            *by,
            *[array(*map(expr, exprs)).alias(name) for name, exprs in arrays.items()],
        )
        .select(
            *by, "_lows", "_highs", posexplode("_values").alias("_quantile", "_value")
        )
        .select(*by, "_quantile", *_histogram_bucket())
        .filter("_bucket IS NOT NULL")
        .groupBy(*by, "_quantile", "_bucket")
        .agg(
            count("*").alias("_n"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
        )
    )

    quantile_window = Window.partitionBy(*by, "_quantile")
    positions = ", ".join(quantile.position("_total") for quantile in quantiles)
    cumulative = histogram.select(
        "*",
        F.sum("_n").over(quantile_window.orderBy("_bucket")).alias("_through"),
        F.sum("_n").over(quantile_window).alias("_total"),
    )
    has_lower, has_upper = (
        f"{round_fn}(array({positions})[_quantile]) BETWEEN _through - _n AND _through - 1"
        for round_fn in ("floor", "ceil")
    )

    # If the two values around the position fall in different buckets, they are the lower bucket's
    # maximum and the upper bucket's minimum, so no further narrowing is needed.
    has_both = f"{has_lower} AND {has_upper}"
    bracket_exprs = {
        "low": f"CASE WHEN {has_both} THEN _min WHEN {has_lower} THEN _max END",
        "high": f"CASE WHEN {has_both} THEN _max WHEN {has_upper} THEN _min END",
        "undecided": f"if({has_both} AND _min < _max, _n, 0)",
    }
    return (
        cumulative.select(
            *by,
            "_quantile",
            *[expr(f"{sql} AS _{name}") for name, sql in bracket_exprs.items()],
        )
        .groupBy(*by)
        .agg(
            F.max("_undecided").alias("_undecided"),
            *[
                expr(f"max(_{bound}) FILTER (WHERE _quantile = {i}) AS _{bound}_{i}")
                for i in range(len(quantiles))
                for bound in ("low", "high")
            ],
        )
    )


def _histogram_bucket() -> list[Column]:
    """Return expressions for an order-preserving bucket index and the clamped value.

    Buckets are logarithmic on the first pass, then equal-width within the bracket. Values outside
    the bracket are clamped to its bounds so that a converged bracket does not change.
    """
    value = "_value"
    low = "_lows[_quantile]"
    high = "_highs[_quantile]"
    magnitude = f"floor((log2(abs({value})) - ({_SMALLEST_EXPONENT})) * {_BUCKETS_PER_DOUBLING})"
    bucket = (
        f"CASE WHEN {low} IS NULL THEN if({value} = 0, 0, bigint(sign({value})) * {magnitude})"
        f" WHEN {value} <= {low} THEN 0 WHEN {value} >= {high} THEN {_BUCKETS_PER_BRACKET + 2}"
        f" ELSE width_bucket({value}, {low}, {high}, {_BUCKETS_PER_BRACKET}) END"
    )
    clamped = f"least(greatest({value}, {low}), {high})"
    return [expr(f"{bucket} AS _bucket"), expr(f"{clamped} AS _value")]
