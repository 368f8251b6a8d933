"""Per-group null imputation and outlier detection, for example by category.

Statistics are kept in DataFrames with one row per group, so there is no limit on the number or
size of the groups.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, min_by

from spendgrid.functions.numbers import double_literal, upper_fence
from spendgrid.operators.cleaning import IMPUTED_MEASURES, SPEND_QUARTILES
from spendgrid.operators.joins import join_lookup
from spendgrid.operators.quantiles import (
    Quantile,
    aggregate_quantiles,
    interpolation_sql,
    medians,
)
from spendgrid.operators.ranking import with_running_count
from spendgrid.runtime.scratch import stage, stage_summary
from spendgrid.runtime.session import run_concurrently
from spendgrid.schema import SPEND


def impute_by_group(
    df: DataFrame, group_col: str, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Impute null measures with the group median, falling back to the overall median.

    Returns the imputed DataFrame, with those measures as doubles, and a log of the imputed cells.
    """
    median_specs = {f"_median_{name}": Quantile(name) for name in IMPUTED_MEASURES}
    non_null_group_df = df.filter(col(group_col).isNotNull())
    group_medians, overall_medians = run_concurrently(
        df.sparkSession,
        [
            lambda: stage_summary(
                aggregate_quantiles(non_null_group_df, median_specs, [group_col]),
                "medians",
            ),
            lambda: medians(df, IMPUTED_MEASURES),
        ],
    )
    with_fill_values = join_lookup(df, group_medians, [group_col]).withColumns(
        {
            f"_fill_{name}": coalesce(
                f"_median_{name}", double_literal(overall_medians[name])
            )
            for name in IMPUTED_MEASURES
        }
    )
    imputed = with_fill_values.withColumns(
        {name: coalesce(name, f"_fill_{name}") for name in IMPUTED_MEASURES}
    )
    log_entries_sql = ", ".join(
        f"if({name} IS NULL, struct('{name}' AS column_name, _fill_{name} AS filled_value,"
        f" if(_median_{name} IS NULL, 'overall', '{group_col}') AS source), NULL)"
        for name in IMPUTED_MEASURES
    )
    imputation_log = (
        with_fill_values.filter(
            " OR ".join(f"{name} IS NULL" for name in IMPUTED_MEASURES)
        )
        .selectExpr(id_col, group_col, f"inline(array({log_entries_sql}))")
        .filter("column_name IS NOT NULL")
        .select(id_col, "column_name", group_col, "filled_value", "source")
    )
    return imputed.select(*df.columns), imputation_log


def find_spend_outliers(df: DataFrame, group_col: str) -> DataFrame:
    """Return rows whose spend exceeds their group's upper IQR fence, added as ``fence``."""
    quartiles = aggregate_quantiles(
        _filter_non_null_spend(df, group_col), SPEND_QUARTILES, [group_col]
    )
    fences = stage_summary(quartiles.select(group_col, _fence()), "fences")
    return join_lookup(df, fences, [group_col], "inner").filter(
        col(SPEND) > col("fence")
    )


def fit_spend_fences_iteratively(df: DataFrame, group_col: str) -> DataFrame:
    """Repeatedly exclude spend outliers and refit each group's fence until none remain.

    The retained values are always a group's smallest, so distinct values are ranked once and the
    only per-group state is the retained count. Each iteration just looks up ranks in that table,
    and converged groups are excluded from later iterations.
    """
    counts = (
        _filter_non_null_spend(df, group_col)
        .groupBy(group_col, SPEND)
        .agg(count("*").alias("n_rows"))
    )
    ranked = stage(with_running_count(counts, SPEND, [group_col]), "ranked-spend")
    active_groups = stage_summary(
        ranked.groupBy(group_col).agg(F.max("n_through").alias("n")), "sizes"
    )

    refits = []
    while not refits or not active_groups.isEmpty():
        refit = _refit_fences(ranked, active_groups, group_col)
        refits.append(refit.withColumn("refit", lit(len(refits) + 1)))
        active_groups = refit.filter("n_within < n").select(
            group_col, col("n_within").alias("n")
        )
    return (
        reduce(DataFrame.unionByName, refits)
        .groupBy(group_col)
        .agg(
            F.max("n").alias("n_values"),
            (F.max("n") - F.min("n")).alias("n_removed"),
            F.max("refit").alias("rounds"),
            min_by("fence", "refit").alias("first_fence"),
            max_by("fence", "refit").alias("final_fence"),
        )
    )


def _refit_fences(
    ranked: DataFrame, active_groups: DataFrame, group_col: str
) -> DataFrame:
    """Fit each group's ``fence`` on its ``n`` smallest values and count the values within it."""

    def value_at(rank: str) -> str:
        return f"min(if(n_through > {rank}, {SPEND}, NULL))"

    quartile_exprs = [
        expr(interpolation_sql(quartile, "n", value_at)).alias(name)
        for name, quartile in SPEND_QUARTILES.items()
    ]
    quartiles = (
        join_lookup(ranked, active_groups, [group_col], "inner")
        .groupBy(group_col, "n")
        .agg(*quartile_exprs)
    )
    fences = stage_summary(quartiles.select(group_col, "n", _fence()), "fences")
    inliers = join_lookup(ranked, fences, [group_col], "inner").filter(
        f"{SPEND} <= fence"
    )
    inlier_counts = inliers.groupBy(*fences.columns).agg(
        F.max("n_through").alias("n_within")
    )
    return stage_summary(inlier_counts, "refit")


def _fence() -> Column:
    return upper_fence(col("q1"), col("q3")).alias("fence")


def _filter_non_null_spend(df: DataFrame, group_col: str) -> DataFrame:
    return df.filter(col(group_col).isNotNull() & col(SPEND).isNotNull())
