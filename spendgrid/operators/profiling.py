"""Data quality profiling. Every profile is partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from spendgrid.functions.moments import bounded_mean_sql
from spendgrid.functions.text import normalize_category
from spendgrid.operators.quantiles import Quantile, aggregate_quantiles
from spendgrid.operators.segmentation import Scale


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return ``n_rows``, ``share`` and frequency rank (``position``) for each non-null class."""
    counts = (
        df.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(count("*").alias("n_rows"))
    )
    rank_window = Window.orderBy(desc("n_rows"), label_col)
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "share": col("n_rows") / F.sum("n_rows").over(total_window),
            "position": row_number().over(rank_window),
        }
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and rate of each column with nulls, plus a total row named ``*``."""
    null_counts = {name: f"count_if(`{name}` IS NULL)" for name in df.columns}
    entries = [
        f"('{name}', {n}, try_divide({n}, count(*)))" for name, n in null_counts.items()
    ]
    entries.append(f"('*', {' + '.join(null_counts.values())}, double(NULL))")
    return (
        df.agg(expr(f"array({', '.join(entries)}) AS entries"))
        .selectExpr("inline(entries) AS (column_name, n_missing, missing_share)")
        .filter("n_missing > 0 OR column_name = '*'")
    )


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Return one row of uniqueness metrics for ``key``. All nulls count as a single key."""
    return (
        df.groupBy(key)
        .agg(count("*").alias("n"))
        .selectExpr(
            "coalesce(sum(n), 0) AS n_rows",
            "count(*) AS n_keys",
            "coalesce(sum(n - 1), 0) AS duplicate_rows",
            "count_if(n > 1) AS repeated_keys",
            "coalesce(max(n), 0) AS max_rows_per_key",
            f"coalesce(sum(n) FILTER (WHERE `{key}` IS NULL), 0) AS null_key_rows",
        )
    )


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct spelling with its normalized value and the totals for that value."""
    clean_value_window = Window.partitionBy("column_name", "clean_value")
    return (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(
            normalize_category(col("raw_value")).alias("clean_value"),
            count("*").alias("n_rows"),
        )
        .withColumns(
            {
                "n_spellings": count("*").over(clean_value_window),
                "clean_rows": F.sum("n_rows").over(clean_value_window),
            }
        )
    )


def compute_drift(df: DataFrame, period_col: str, baseline: Scale) -> DataFrame:
    """Compute counts, mean, exact median and the mean's z-score per period and baseline column."""
    columns = list(baseline.means)
    summary_exprs = [
        expr(
            f"struct(count({name}) AS n_values, count_if({name} IS NULL) AS n_missing,"
            f" {bounded_mean_sql(name)} AS mean) AS _summary_{name}"
        )
        for name in columns
    ]
    median_specs = {f"_median_{name}": Quantile(name) for name in columns}
    entries_sql = ", ".join(
        f"struct('{name}' AS column_name, _summary_{name}.*, _median_{name} AS median,"
        f" {baseline.zscore(name, f'_summary_{name}.mean')} AS mean_shift)"
        for name in columns
    )
    period_stats = aggregate_quantiles(df, median_specs, [period_col], summary_exprs)
    return period_stats.selectExpr(period_col, f"inline(array({entries_sql}))")
