"""Synthetic extracts with known data quality issues, for testing cleaning and training."""

from pyspark.sql import DataFrame, SparkSession

from spendgrid.functions.draws import DEFAULT_SEED
from spendgrid.operators.profiling import class_distribution, key_profile, null_profile
from spendgrid.operators.synthesis import corrupt_items
from spendgrid.runtime.session import run_concurrently
from spendgrid.schema import LABEL
from spendgrid.sources.output import Output, job_output
from spendgrid.sources.tables import Source, read_table


def make_dirty_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly reorder the portfolio and inject nulls, misspellings, duplicates and entry errors.

    Writes ``raw_extract.csv``, the same rows as ``raw_extract.parquet``, and the profiles
    ``class_distribution.parquet``, ``null_profile.parquet`` and ``key_profile.parquet``.
    """
    with job_output(spark, output) as writer:
        return _write_extract(
            corrupt_items(read_table(spark, source, "item_master"), seed=seed), writer
        )


def _write_extract(df: DataFrame, writer: Output) -> DataFrame:
    extract_df = writer.write_table("raw_extract", df)
    write_tasks = [
        lambda: writer.write_csv("raw_extract", extract_df),
        lambda: writer.write_table(
            "class_distribution", class_distribution(extract_df, LABEL)
        ),
        lambda: writer.write_table("null_profile", null_profile(extract_df)),
        lambda: writer.write_table("key_profile", key_profile(extract_df, "item_id")),
    ]
    run_concurrently(writer.spark, write_tasks)
    return extract_df
