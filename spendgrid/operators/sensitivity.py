"""Sensitivity analysis of the settings, with all scenarios sharing the same few scans.

Deduplication, imputation and quartiles are independent of the settings, and the outlier fence only
affects spend. Each fence width therefore adds one spend column, and a scenario selects columns and
weights. Capping preserves sort order, so spend is ranked once for all widths.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from spendgrid.functions.numbers import double_literal
from spendgrid.functions.quadrants import AXES, Driver, axis_score, assign_quadrant
from spendgrid.operators.cleaning import CleanedExtract
from spendgrid.operators.features import lead_time_bucket
from spendgrid.operators.quantiles import medians
from spendgrid.operators.segmentation import (
    Scale,
    is_high_on_chart,
    rank_name,
    with_driver_ranks,
)
from spendgrid.runtime.scratch import stage_summary
from spendgrid.runtime.session import wide_expressions
from spendgrid.schema import SPEND

SCALE_FACTORS = {"half": 0.5, "double": 2.0}


@dataclass(frozen=True)
class Settings:
    """Parameters for outlier capping, lead-time buckets, scores and chart coordinates."""

    fence_width: float
    lead_time_edges: tuple[float, ...]
    drivers: tuple[Driver, ...]

    def variations(self, factor: float) -> dict[str, "Settings"]:
        """Map each setting name to a copy with that setting multiplied by ``factor``."""
        edges = tuple(edge * factor for edge in self.lead_time_edges)
        return {
            "fence_width": replace(self, fence_width=self.fence_width * factor),
            "lead_time_edges": replace(self, lead_time_edges=edges),
            **{
                driver.column: self._reweighted(driver, factor)
                for driver in self.drivers
            },
        }

    def _reweighted(self, target: Driver, factor: float) -> "Settings":
        """Scale the weight of ``target`` and renormalize its axis so absolute weights sum to 1."""
        axis_drivers = [driver for driver in self.drivers if driver.axis == target.axis]
        weights = {
            driver: driver.weight * (factor if driver == target else 1)
            for driver in axis_drivers
        }
        total = sum(map(abs, weights.values()))
        normalized = {
            driver: driver._replace(weight=weight / total)
            for driver, weight in weights.items()
        }
        return replace(
            self,
            drivers=tuple(normalized.get(driver, driver) for driver in self.drivers),
        )


def count_quadrant_changes(cleaned: CleanedExtract, baseline: Settings) -> DataFrame:
    """Count items capped and items reclassified from ``baseline`` per ``setting`` and ``change``."""
    with wide_expressions(cleaned.kept.sparkSession):
        return stage_summary(_aggregate_quadrant_changes(cleaned, baseline), "moves")


def _aggregate_quadrant_changes(
    cleaned: CleanedExtract, baseline: Settings
) -> DataFrame:
    scenarios = {
        (setting, change): config
        for change, factor in SCALE_FACTORS.items()
        for setting, config in baseline.variations(factor).items()
    }
    configs = list(dict.fromkeys([baseline, *scenarios.values()]))
    widths = sorted({config.fence_width for config in configs})
    spend_cols = {width: f"spend_{i}" for i, width in enumerate(widths)}
    drivers_by_config = {
        config: _replace_spend_column(config.drivers, spend_cols[config.fence_width])
        for config in configs
    }
    driver_by_column = {
        driver.column: driver
        for drivers in drivers_by_config.values()
        for driver in drivers
    }

    uncapped_df = replace(
        cleaned, statistics=replace(cleaned.statistics, q1=None)
    ).items()
    fences = {
        name: replace(cleaned.statistics, fence_width=width).fence
        for width, name in spend_cols.items()
    }
    capped_exprs = {
        name: least(SPEND, double_literal(fence)) for name, fence in fences.items()
    }
    scale = Scale.fit(uncapped_df.withColumns(capped_exprs), list(driver_by_column))
    driver_groups = dict.fromkeys(
        _filter_drivers_by_axis(drivers, axis)
        for drivers in drivers_by_config.values()
        for axis in AXES
    )
    score_cols = {
        axis_drivers: f"score_{i}" for i, axis_drivers in enumerate(driver_groups)
    }
    zscore_exprs = {f"z_{name}": expr(scale.zscore(name)) for name in driver_by_column}
    score_exprs = {
        name: _score(axis_drivers) for axis_drivers, name in score_cols.items()
    }

    def with_scores(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(capped_exprs)
            .withColumns(zscore_exprs)
            .withColumns(score_exprs)
        )

    # Pre-aggregate items with identical threshold flags and buckets before evaluating scenarios.
    thresholds = medians(with_scores(uncapped_df), list(score_exprs))
    bucket_cols = {
        config.lead_time_edges: f"bucket_{i}" for i, config in enumerate(configs)
    }
    grouping_exprs = [
        *[(col(name) < col(SPEND)).alias(f"lowered_{name}") for name in capped_exprs],
        *[lead_time_bucket(edges).alias(name) for edges, name in bucket_cols.items()],
        *[
            (col(name) > double_literal(threshold)).alias(f"high_{name}")
            for name, threshold in thresholds.items()
        ],
        *[
            is_high_on_chart(_axis_proxy(axis_drivers)).alias(f"chart_{name}")
            for axis_drivers, name in score_cols.items()
        ],
    ]
    ranked_df = _with_ranks(uncapped_df.drop("item_id"), baseline.drivers, fences)
    patterns_df = with_scores(ranked_df).select(grouping_exprs)
    patterns_df = patterns_df.groupBy(patterns_df.columns).agg(
        count("*").alias("n_items")
    )

    def build_assignments(config: Settings) -> dict[str, Column]:
        axis_score_cols = [
            score_cols[_filter_drivers_by_axis(drivers_by_config[config], axis)]
            for axis in AXES
        ]
        return {
            "n_bucket_moved": col(bucket_cols[config.lead_time_edges]),
            "n_quadrant_moved": assign_quadrant(
                *[col(f"high_{name}") for name in axis_score_cols]
            ),
            "n_chart_moved": assign_quadrant(
                *[col(f"chart_{name}") for name in axis_score_cols]
            ),
        }

    scenario_metrics = [
        struct(
            lit(setting).alias("setting"),
            lit(change).alias("change"),
            _count_items_where(col(f"lowered_{spend_cols[config.fence_width]}")).alias(
                "n_capped"
            ),
            *[
                _count_items_where(~assignment.eqNullSafe(col(name))).alias(name)
                for name, assignment in build_assignments(config).items()
            ],
        )
        for (setting, change), config in scenarios.items()
    ]
    metrics_df = patterns_df.withColumns(build_assignments(baseline)).agg(
        array(*scenario_metrics).alias("outcomes")
    )
    return metrics_df.select(inline("outcomes"))


def _count_items_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("n_items"))), lit(0))


def _with_ranks(
    uncapped_df: DataFrame, drivers: tuple[Driver, ...], fences: dict[str, float | None]
) -> DataFrame:
    """Add percentile ranks for ``drivers`` and for spend capped at each of ``fences``.

    Values below a fence keep their uncapped rank. Values at or above it tie at their average rank.
    """
    ranked_df = with_driver_ranks(uncapped_df, drivers=drivers)
    is_tied = {
        name: col(SPEND) >= double_literal(fence) for name, fence in fences.items()
    }
    n_values, *tie_counts = uncapped_df.agg(
        count(SPEND), *map(count_if, is_tied.values())
    ).first()
    for spend_driver in (driver for driver in drivers if driver.column == SPEND):
        for name, n_tied in zip(fences, tie_counts, strict=True):
            max_tied_rank = n_tied if spend_driver.inverted else n_values
            tied_percentile = (
                100 * (max_tied_rank - (n_tied - 1) / 2) / max(n_values, 1)
            )
            rank = when(is_tied[name], tied_percentile).otherwise(
                col(rank_name(spend_driver))
            )
            ranked_df = ranked_df.withColumn(
                rank_name(*_replace_spend_column((spend_driver,), name)), rank
            )
    return ranked_df


def _replace_spend_column(
    drivers: tuple[Driver, ...], column: str
) -> tuple[Driver, ...]:
    overrides = {"column": column, "short_name": column}
    return tuple(
        driver._replace(**overrides) if driver.column == SPEND else driver
        for driver in drivers
    )


def _filter_drivers_by_axis(
    drivers: tuple[Driver, ...], axis: str
) -> tuple[Driver, ...]:
    return tuple(driver for driver in drivers if driver.axis == axis)


def _score(axis_drivers: tuple[Driver, ...]) -> Column:
    return axis_score(
        axis_drivers[0].axis,
        lambda driver: driver.oriented(f"z_{driver.column}"),
        axis_drivers,
    )


def _axis_proxy(axis_drivers: tuple[Driver, ...]) -> Column:
    return axis_score(axis_drivers[0].axis, rank_name, axis_drivers)
