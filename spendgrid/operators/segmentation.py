"""Score items on supply risk and profit impact, and assign them to sourcing matrix quadrants."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from spendgrid.functions.draws import KeyedRandom
from spendgrid.functions.moments import bounded_mean_sql, double_literal_sql, zscore
from spendgrid.functions.numbers import double_literal
from spendgrid.functions.quadrants import (
    AXES,
    DRIVER_COLUMNS,
    DRIVERS,
    Driver,
    axis_score,
    assign_quadrant,
)
from spendgrid.operators.joins import join_lookup
from spendgrid.operators.quantiles import Quantile, aggregate_quantiles, medians
from spendgrid.operators.ranking import (
    with_estimated_percentile_ranks,
    with_percentile_ranks,
)
from spendgrid.runtime.files import Folder
from spendgrid.runtime.scratch import stage_summary
from spendgrid.schema import LABEL

SCORES = ("risk_score", "impact_score")
PROXIES = ("risk_proxy", "impact_proxy")

# Standard deviation, in score units, of the difference between analyst judgment and the formula.
JUDGMENT_NOISE = 0.02

# Compare chart coordinates at this precision so floating-point summation order cannot break ties.
PROXY_DECIMALS = 9

# The smallest coordinate that rounds to more than 50. A comparison is much cheaper than rounding.
_MIN_HIGH_PROXY = float(f"50.{'0' * PROXY_DECIMALS}5")


@dataclass(frozen=True)
class Scale:
    """Per-column means and sample standard deviations used for standardization.

    They are applied as literals, so an item's score is bit-identical wherever it is computed.
    This matters for an item whose score equals the median.
    """

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = DRIVER_COLUMNS) -> "Scale":
        """Compute the mean and standard deviation of ``columns`` in one scan, ignoring nulls."""
        moments = df.agg(*_mean_stddev_aggregates(columns)).first()
        return cls(
            {name: moments[f"_mean_{name}"] for name in columns},
            {name: moments[f"_deviation_{name}"] for name in columns},
        )

    def zscore(self, name: str, value: str | None = None) -> str:
        """Return SQL for the z-score of column ``name``, or of ``value`` on that column's scale."""
        return zscore(
            value or name,
            double_literal_sql(self.means[name]),
            double_literal_sql(self.deviations[name]),
        )

    def score(self, items: DataFrame, drivers: Sequence[Driver] = DRIVERS) -> DataFrame:
        """Add ``risk_score`` and ``impact_score``; a score is null if any of its drivers is."""
        return _with_scores(items, self.zscore, drivers)


@dataclass(frozen=True)
class Segmentation:
    """A fitted segmentation model: weighted drivers, their scale, and a threshold per axis."""

    drivers: tuple[Driver, ...]
    scale: Scale
    risk_cut: float | None
    impact_cut: float | None

    @classmethod
    def fit(
        cls,
        items: DataFrame,
        rank_error: float | None = None,
        drivers: Sequence[Driver] = DRIVERS,
    ) -> "Segmentation":
        """Fit with the median scores as thresholds; these are exact unless ``rank_error`` is set."""
        scale = Scale.fit(items, [driver.column for driver in drivers])
        thresholds = medians(scale.score(items, drivers), SCORES, rank_error)
        return cls(tuple(drivers), scale, *thresholds.values())

    @classmethod
    def load(cls, folder: Folder) -> "Segmentation":
        """Load a model written by ``save``."""
        saved = folder.read_json("segmentation")
        drivers = tuple(Driver(*fields) for fields in saved["drivers"])
        return cls(
            drivers, Scale(**saved["scale"]), saved["risk_cut"], saved["impact_cut"]
        )

    def save(self, folder: Folder) -> None:
        """Write the model to ``segmentation.json``."""
        folder.write_json("segmentation", asdict(self))

    def apply(self, items: DataFrame) -> DataFrame:
        """Add both scores and set ``quadrant`` per row. A score at the threshold counts as low."""
        scored_df = self.scale.score(items, self.drivers)
        return scored_df.withColumn(LABEL, assign_quadrant(*self._is_high()))

    def borderline(self, items: DataFrame, margin: float = JUDGMENT_NOISE) -> DataFrame:
        """Return items within ``margin`` of a threshold, with the ``other_quadrant`` across it."""
        high_risk, high_impact = self._is_high()
        near_risk = F.abs(col("risk_score") - double_literal(self.risk_cut)) <= margin
        near_impact = (
            F.abs(col("impact_score") - double_literal(self.impact_cut)) <= margin
        )
        flagged_df = self.apply(items).withColumns(
            {
                "near_risk": near_risk,
                "near_impact": near_impact,
                "other_quadrant": assign_quadrant(
                    high_risk != near_risk, high_impact != near_impact
                ),
            }
        )
        return flagged_df.filter(f"{LABEL} IS NOT NULL AND (near_risk OR near_impact)")

    def _is_high(self) -> tuple[Column, Column]:
        return (
            col("risk_score") > double_literal(self.risk_cut),
            col("impact_score") > double_literal(self.impact_cut),
        )


def segment_items(items: DataFrame) -> DataFrame:
    """Fit a segmentation on ``items`` and assign their quadrants without shuffling the rows."""
    return Segmentation.fit(items).apply(items)


def segment_items_by_group(items: DataFrame, group_col: str) -> DataFrame:
    """Like ``segment_items``, but fit a separate segmentation for each value of ``group_col``."""
    moments_df = stage_summary(
        items.groupBy(group_col).agg(*_mean_stddev_aggregates(DRIVER_COLUMNS)),
        "group-moments",
    )
    scored_df = _with_scores(
        join_lookup(items, moments_df, [group_col]),
        lambda name: zscore(name, f"_mean_{name}", f"_deviation_{name}"),
    ).select(*items.columns, *SCORES)
    median_specs = {f"_median_{score}": Quantile(score) for score in SCORES}
    thresholds_df = stage_summary(
        aggregate_quantiles(scored_df, median_specs, [group_col]), "group-cuts"
    )
    quadrant = assign_quadrant(
        *[col(score) > col(f"_median_{score}") for score in SCORES]
    )
    return (
        join_lookup(scored_df, thresholds_df, [group_col])
        .withColumn(LABEL, quadrant)
        .drop(*thresholds_df.columns[1:])
    )


def with_noisy_labels(
    items: DataFrame, rng: KeyedRandom, noise_stddev: float = JUDGMENT_NOISE
) -> DataFrame:
    """Set ``quadrant`` from ``noisy_risk`` and ``noisy_impact``, the scores plus Gaussian noise.

    The labels are not a deterministic function of the drivers, so a model trained on them cannot
    simply reproduce the scoring formula.
    """
    noisy_scores = {
        f"noisy_{axis}": col(f"{axis}_score") + noise_stddev * rng.normal(axis)
        for axis in AXES
    }
    scored_df = Scale.fit(items).score(items).withColumns(noisy_scores)
    is_high = [
        col(name) > double_literal(threshold)
        for name, threshold in medians(scored_df, list(noisy_scores)).items()
    ]
    return scored_df.withColumn(LABEL, assign_quadrant(*is_high))


def with_driver_ranks(
    items: DataFrame,
    max_error: float | None = None,
    drivers: Sequence[Driver] = DRIVERS,
    key: str | None = None,
) -> DataFrame:
    """Add each driver's percentile rank as ``rank_<short name>``; higher means more risk or impact.

    Ranks are exact unless ``max_error``, in percentile points, is set. Pass a unique ``key`` to
    avoid shuffling the other columns of a wide table.
    """
    rank_inputs = {
        rank_name(driver): expr(driver.oriented(driver.column)) for driver in drivers
    }
    if max_error is None:
        return with_percentile_ranks(items, rank_inputs, key=key)
    return with_estimated_percentile_ranks(items, rank_inputs, max_error)


def with_chart_coordinates(
    items: DataFrame,
    max_error: float | None = None,
    drivers: Sequence[Driver] = DRIVERS,
    key: str | None = None,
) -> DataFrame:
    """Add ``risk_proxy`` and ``impact_proxy``, the weighted percentile ranks within ``items``.

    Unlike the scores, they range from 0 to 100 and are robust to long-tailed spend.
    """
    proxies = [
        proxy.alias(name)
        for proxy, name in zip(chart_coordinate_columns(drivers), PROXIES, strict=True)
    ]
    return with_driver_ranks(items, max_error, drivers, key).select(
        *items.columns, *proxies
    )


def chart_coordinate_columns(drivers: Sequence[Driver] = DRIVERS) -> list[Column]:
    """Return both chart coordinate expressions. Requires the rank columns of ``drivers``."""
    return [axis_score(axis, rank_name, drivers) for axis in AXES]


def chart_quadrant(proxies: Sequence[Column | str] = PROXIES) -> Column:
    """Return an item's chart quadrant, using a threshold of 50 on each axis."""
    return assign_quadrant(*map(is_high_on_chart, proxies))


def is_high_on_chart(proxy: Column | str) -> Column:
    """Return whether a chart coordinate is above the threshold."""
    return (col(proxy) if isinstance(proxy, str) else proxy) >= _MIN_HIGH_PROXY


def chart_cell(proxy: str, cells_per_axis: int) -> Column:
    """Bin a chart coordinate into equal-width cells numbered from 1. Upper bounds are inclusive."""
    return ceil(F.round(proxy, PROXY_DECIMALS) / (100 / cells_per_axis)).cast("int")


def rank_name(driver: Driver) -> str:
    """Return the name of the rank column that ``with_driver_ranks`` adds for ``driver``."""
    return f"rank_{driver.short_name}"


def _mean_stddev_aggregates(columns: Sequence[str]) -> list[Column]:
    means = [expr(f"{bounded_mean_sql(name)} AS _mean_{name}") for name in columns]
    return means + [
        expr(f"stddev_samp({name}) AS _deviation_{name}") for name in columns
    ]


def _with_scores(
    items: DataFrame,
    zscore_fn: Callable[[str], str],
    drivers: Sequence[Driver] = DRIVERS,
) -> DataFrame:
    def oriented_zscore_sql(driver: Driver) -> str:
        return driver.oriented(zscore_fn(driver.column))

    scores = {
        f"{axis}_score": axis_score(axis, oriented_zscore_sql, drivers) for axis in AXES
    }
    return items.withColumns(scores)
