"""Raw data profiling jobs: class balance, nulls, keys, spellings, rule violations and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, to_date, trunc

from spendgrid.operators import profiling, sketches
from spendgrid.operators.cleaning import standardize_text
from spendgrid.operators.merging import distinct_updates
from spendgrid.operators.segmentation import Scale
from spendgrid.operators.validation import validate
from spendgrid.runtime.scratch import frees_scratch, stage
from spendgrid.runtime.session import run_concurrently
from spendgrid.schema import CATEGORICALS, LABEL, MEASURES
from spendgrid.sources.output import job_output
from spendgrid.sources.tables import Source, read_table


def class_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count the extract's rows per label to check that each class has enough training examples."""
    return profiling.class_distribution(read_table(spark, source, "raw_extract"), LABEL)


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the extract's null and NaN values, per column and in total."""
    return profiling.null_profile(read_table(spark, source, "raw_extract"))


def key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate and null ``item_id`` keys in the extract."""
    return profiling.key_profile(read_table(spark, source, "raw_extract"), "item_id")


def spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """List the spelling variants in the extract's categorical columns that cleaning will merge."""
    return profiling.spelling_variants(
        read_table(spark, source, "raw_extract"), CATEGORICALS
    )


def validate_item_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the extract and return one row per rule violation that cleaning cannot repair.

    Writes ``valid_rows.parquet`` and ``quarantined_rows.parquet``.
    """
    valid_df, invalid_df = validate(read_table(spark, source, "raw_extract"))
    with job_output(spark, output) as writer:
        _, quarantined_df = writer.write_tables(
            valid_rows=valid_df, quarantined_rows=invalid_df
        )
    violations_df = quarantined_df.select("row_id", "item_id", inline("violations"))
    return violations_df.select("row_id", "column_name", "item_id", "rule", "value")


@frees_scratch
def measure_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the weekly drift of incoming measures against the portfolio used for fitting."""
    updates_df = read_table(spark, source, "item_updates")
    week_start = trunc(to_date("extracted_at"), "week").alias("week_start")
    weekly_df = distinct_updates(updates_df.select("update_id", week_start, *MEASURES))
    staged_df, baseline_scale = run_concurrently(
        spark,
        [
            lambda: stage(weekly_df, "weekly-measures"),
            lambda: Scale.fit(read_table(spark, source, "item_master"), MEASURES),
        ],
    )
    drift_df = profiling.compute_drift(staged_df, "week_start", baseline_scale)
    return drift_df.withColumnsRenamed({"mean": "week_mean", "median": "week_median"})


def approx_distinct_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct values in each column of the extract, in one scan."""
    raw_df = read_table(spark, source, "raw_extract")
    return sketches.estimate_distinct_counts(raw_df.drop("row_id"))


def approx_measure_quartiles(
    spark: SparkSession, source: Source, rank_error: float = sketches.DEFAULT_RANK_ERROR
) -> DataFrame:
    """Estimate the quartiles of every measure in every category of the extract, in one scan."""
    standardized_df = standardize_text(
        read_table(spark, source, "raw_extract"), ["category"]
    )
    return sketches.estimate_quartiles(
        standardized_df, "category", MEASURES, rank_error
    )


def approx_frequent_suppliers(
    spark: SparkSession,
    source: Source,
    min_share: float = 0.005,
    count_error: float = 0.001,
) -> DataFrame:
    """Estimate which suppliers have at least ``min_share`` of the rows, without a full count."""
    standardized_df = standardize_text(
        read_table(spark, source, "raw_extract"), ["supplier_name"]
    )
    return sketches.estimate_frequent_values(
        standardized_df, "supplier_name", min_share, count_error
    )
