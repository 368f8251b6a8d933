"""Procurement reports on the distribution of items, suppliers and spend across quadrants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from spendgrid.functions.numbers import IQR_MULTIPLIER
from spendgrid.functions.quadrants import (
    DRIVER_COLUMNS,
    DRIVERS,
    HIGH_RISK_QUADRANTS,
    NEW,
    QUADRANTS,
    UNLABELLED,
    UNSCORED,
    Driver,
)
from spendgrid.operators.cleaning import CleaningStatistics, clean_items
from spendgrid.operators.features import LEAD_TIME_EDGES
from spendgrid.operators.merging import CHANGE_ORDER, latest_updates
from spendgrid.operators.quantiles import Quantile, aggregate_quantiles
from spendgrid.operators.ranking import with_running_totals
from spendgrid.operators.segmentation import (
    Segmentation,
    chart_quadrant,
    segment_items,
    with_chart_coordinates,
)
from spendgrid.operators.sensitivity import Settings, count_quadrant_changes
from spendgrid.runtime.scratch import frees_scratch, stage
from spendgrid.runtime.session import run_concurrently
from spendgrid.schema import LABEL, SPEND
from spendgrid.sources.output import job_output
from spendgrid.sources.tables import Source, read_table


@frees_scratch
def quadrant_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Clean and segment a raw extract, then aggregate items, suppliers and spend per quadrant."""
    summary_df = (
        _segment_extract(spark, source)
        .fillna({LABEL: UNSCORED})
        .groupBy(LABEL)
        .agg(
            count("*").alias("n_items"),
            count_distinct("supplier_name").alias("n_suppliers"),
            F.sum(SPEND).alias("total_spend"),
            avg("risk_score").alias("mean_risk"),
            avg("impact_score").alias("mean_impact"),
        )
    )
    # The unpartitioned window is safe because it covers at most five rows.
    spend_share_expr = (
        "try_divide(total_spend, sum(total_spend) OVER ()) AS spend_share"
    )
    return summary_df.selectExpr(
        LABEL,
        "n_items",
        "n_suppliers",
        "total_spend",
        spend_share_expr,
        "mean_risk",
        "mean_impact",
    )


@frees_scratch
def supplier_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each supplier's item counts per quadrant and total, median and high-risk spend."""
    quadrant_count_columns = {
        name: f"n_{name.lower().replace('-', '_')}" for name in QUADRANTS
    }
    total_exprs = {
        "n_items": "count(*)",
        **{
            column: f"count_if({LABEL} = '{name}')"
            for name, column in quadrant_count_columns.items()
        },
        "n_single_source": "count_if(single_source_flag = 1)",
        "total_spend": f"sum({SPEND})",
    }
    high_risk_spend_expr = (
        f"coalesce(sum({SPEND}) FILTER (WHERE {LABEL} IN {HIGH_RISK_QUADRANTS}), 0D)"
    )
    agg_exprs = {**total_exprs, "high_risk_spend": high_risk_spend_expr}
    exposure_df = aggregate_quantiles(
        _segment_extract(spark, source),
        {"median_spend": Quantile(SPEND)},
        by=["supplier_name"],
        also=[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()],
    )
    return exposure_df.select(
        "supplier_name", *total_exprs, "median_spend", "high_risk_spend"
    )


def top_items_per_quadrant(
    spark: SparkSession, source: Source, n_items: int = 15
) -> DataFrame:
    """Return the top ``n_items`` items by spend in each category and quadrant."""
    group_keys = ["category", LABEL]
    items_df = segment_items(read_table(spark, source, "item_master")).filter(
        col(LABEL).isNotNull()
    )
    # Spark applies the top-N limit to each input partition first, so it never shuffles full groups.
    position = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc(SPEND), "item_id")
    )
    ranked_df = items_df.select(
        *group_keys, position.alias("position"), "item_id", "supplier_name", SPEND
    )
    group_counts_df = items_df.groupBy(*group_keys).agg(count("*").alias("group_items"))
    return ranked_df.filter(col("position") <= n_items).join(
        group_counts_df, group_keys
    )


@frees_scratch
def quadrant_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate item counts and spend by quadrant transition after upserting the latest updates.

    The segmentation is refitted on the merged portfolio, so items with no update can also move.
    """
    master_df = read_table(spark, source, "item_master").select(
        "item_id", *DRIVER_COLUMNS
    )
    updates_df = read_table(spark, source, "item_updates")
    cleaning_stats, segmentation = run_concurrently(
        spark,
        [
            lambda: CleaningStatistics.fit(master_df),
            lambda: Segmentation.fit(master_df),
        ],
    )
    drivers_struct = struct(*DRIVER_COLUMNS)
    from_quadrant = coalesce(LABEL, lit(UNSCORED)).alias("from_quadrant")
    baseline_df = segmentation.apply(master_df).select(
        "item_id", from_quadrant, drivers_struct.alias("stored")
    )
    latest_updates_df = latest_updates(
        updates_df.select("item_id", *CHANGE_ORDER, *DRIVER_COLUMNS)
    )
    cleaned_updates_df = cleaning_stats.clean(latest_updates_df).select(
        "item_id", drivers_struct.alias("changed")
    )
    merged_df = (
        baseline_df.join(cleaned_updates_df, "item_id", "full")
        .withColumn("current", coalesce("changed", "stored"))
        .selectExpr("from_quadrant", "changed IS NULL AS is_untouched", "current.*")
    )
    return (
        segment_items(stage(merged_df, "merged-drivers"))
        .fillna({"from_quadrant": NEW, LABEL: UNSCORED})
        .groupBy("from_quadrant", col(LABEL).alias("to_quadrant"))
        .agg(
            count("*").alias("n_items"),
            count_if("is_untouched").alias("n_untouched"),
            F.sum(SPEND).alias("spend_after"),
        )
    )


@frees_scratch
def segmentation_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate items by their analyst-assigned, score-based and chart-based quadrants."""
    analyst_quadrant = coalesce(LABEL, lit(UNLABELLED)).alias("analyst_quadrant")
    items_df = read_table(spark, source, "item_master").select(
        "item_id", analyst_quadrant, *DRIVER_COLUMNS
    )
    segmentation, coordinates_df = run_concurrently(
        spark,
        [lambda: Segmentation.fit(items_df), lambda: with_chart_coordinates(items_df)],
    )
    return (
        segmentation.apply(coordinates_df)
        .groupBy(
            "analyst_quadrant",
            col(LABEL).alias("score_quadrant"),
            chart_quadrant().alias("chart_quadrant"),
        )
        .agg(count("*").alias("n_items"), F.sum(SPEND).alias("total_spend"))
    )


@frees_scratch
def spend_pareto_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC (Pareto) classes by cumulative spend to show where spend is concentrated.

    In descending spend order, an item is A if the preceding items total less than ``a_percent`` of
    all spend, B if less than ``b_percent``, and C otherwise. Sums are in whole cents; negative
    spend counts as 0.
    """
    items_df = segment_items(read_table(spark, source, "item_master")).select(
        "item_id", SPEND, LABEL
    )
    spend_cents = (greatest(SPEND, lit(0.0)) * 100).cast("decimal(24)")
    total_cents = lit(items_df.agg(F.sum(spend_cents)).first()[0]).cast("decimal(34)")
    increments = {"position": lit(1), "through": spend_cents}
    cumulative_df = with_running_totals(items_df, [desc(SPEND), "item_id"], increments)
    scaled_preceding_cents = 100 * (col("through") - spend_cents)
    spend_class = when(scaled_preceding_cents < a_percent * total_cents, "A").when(
        scaled_preceding_cents < b_percent * total_cents, "B"
    )
    return cumulative_df.select(
        *items_df.columns,
        "position",
        try_divide(col("through").cast("double"), total_cents).alias(
            "cumulative_share"
        ),
        spend_class.otherwise("C").alias("spend_class"),
    )


def settings_sensitivity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    fence_width: float = IQR_MULTIPLIER,
    fast_days: float = LEAD_TIME_EDGES[0],
    medium_days: float = LEAD_TIME_EDGES[1],
    *,
    drivers: Sequence[Driver] = DRIVERS,
) -> DataFrame:
    """Halve and double each setting in turn, and count the reclassified items in the extract.

    Writes ``settings_sensitivity.parquet``.
    """
    base_settings = Settings(fence_width, (fast_days, medium_days), tuple(drivers))
    required_columns = {
        "row_id",
        "item_id",
        SPEND,
        "avg_lead_time_days",
        *[driver.column for driver in drivers],
    }
    with job_output(spark, output) as writer:
        cleaning_result = clean_items(
            read_table(spark, source, "raw_extract").select(*sorted(required_columns))
        )
        return writer.write_table(
            "settings_sensitivity",
            count_quadrant_changes(cleaning_result, base_settings),
        )


def _segment_extract(spark: SparkSession, source: Source) -> DataFrame:
    raw_df = read_table(spark, source, "raw_extract")
    projected_df = raw_df.select("row_id", "item_id", "supplier_name", *DRIVER_COLUMNS)
    return segment_items(clean_items(projected_df).items())
