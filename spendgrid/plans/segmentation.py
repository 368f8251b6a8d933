"""Segmentation jobs that assign items to quadrants of the sourcing matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from spendgrid.functions.draws import DEFAULT_SEED, KeyedRandom
from spendgrid.functions.numbers import double_literal
from spendgrid.functions.quadrants import DRIVER_COLUMNS, DRIVERS
from spendgrid.operators.segmentation import (
    JUDGMENT_NOISE,
    PROXIES,
    SCORES,
    Scale,
    Segmentation,
    with_noisy_labels,
    segment_items_by_group,
    with_chart_coordinates,
    with_driver_ranks,
)
from spendgrid.operators.sketches import DEFAULT_RANK_ERROR
from spendgrid.schema import LABEL
from spendgrid.sources.output import job_output
from spendgrid.sources.tables import Source, read_table


def segment_items(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score items on supply risk and profit impact, and split them into quadrants at the medians.

    Writes ``segmented_items.parquet``, ``quadrant_counts.parquet`` and ``segmentation.json``.
    """
    items_df = read_table(spark, source, "item_master")
    with job_output(spark, output) as writer:
        segmentation = Segmentation.fit(items_df)
        segmentation.save(writer)
        scored_df = segmentation.apply(items_df).select("item_id", *SCORES, LABEL)
        segmented_df = writer.write_table("segmented_items", scored_df)
        counts_df = segmented_df.groupBy(LABEL).agg(count("*").alias("n_items"))
        writer.write_table("quadrant_counts", counts_df)
    return segmented_df


def approx_segment_items(
    spark: SparkSession, source: Source, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Segment items at approximate medians; only items near a threshold can change quadrant."""
    items_df = read_table(spark, source, "item_master")
    segmentation = Segmentation.fit(items_df, rank_error)
    thresholds = {
        "risk_cut": double_literal(segmentation.risk_cut),
        "impact_cut": double_literal(segmentation.impact_cut),
    }
    return (
        segmentation.apply(items_df)
        .withColumns(thresholds)
        .select("item_id", *SCORES, *thresholds, LABEL)
    )


def segment_within_category(spark: SparkSession, source: Source) -> DataFrame:
    """Segment each category separately, so items are scored relative to their own category."""
    items_df = read_table(spark, source, "item_master").select(
        "item_id", "category", *DRIVER_COLUMNS
    )
    return segment_items_by_group(items_df, "category").drop(*DRIVER_COLUMNS)


def borderline_items(
    spark: SparkSession, source: Source, margin: float = JUDGMENT_NOISE
) -> DataFrame:
    """Return items within ``margin`` of a threshold, which an analyst might label differently."""
    items_df = read_table(spark, source, "item_master").select(
        "item_id", *DRIVER_COLUMNS
    )
    return Segmentation.fit(items_df).borderline(items_df, margin).drop(*DRIVER_COLUMNS)


def noisy_quadrant_labels(
    spark: SparkSession,
    source: Source,
    noise: float = JUDGMENT_NOISE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate training labels from the scores, with seeded noise to simulate analyst judgment."""
    items_df = read_table(spark, source, "item_master").select(
        "item_id", *DRIVER_COLUMNS
    )
    return with_noisy_labels(items_df, KeyedRandom("item_id", seed), noise).drop(
        *DRIVER_COLUMNS
    )


def standardize_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute z-scores of the eight risk and impact drivers for every raw row."""
    raw_df = read_table(spark, source, "raw_extract")
    scale = Scale.fit(raw_df)
    zscore_exprs = [
        f"{scale.zscore(driver.column)} AS z_{driver.short_name}" for driver in DRIVERS
    ]
    return raw_df.selectExpr("row_id", *zscore_exprs)


def percentile_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentile ranks of the eight risk and impact drivers for every raw row."""
    raw_df = read_table(spark, source, "raw_extract").select("row_id", *DRIVER_COLUMNS)
    return with_driver_ranks(raw_df).drop(*DRIVER_COLUMNS)


def approx_matrix_coordinates(
    spark: SparkSession, source: Source, max_error: float = 0.5
) -> DataFrame:
    """Estimate every item's chart coordinates to within ``max_error`` points, without a shuffle."""
    items_df = read_table(spark, source, "item_master").select(
        "item_id", *DRIVER_COLUMNS
    )
    return with_chart_coordinates(items_df, max_error).select("item_id", *PROXIES)
