"""Batch jobs that apply the change feed to the stored portfolio."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendgrid.operators.cleaning import CleaningStatistics
from spendgrid.operators.merging import as_of, distinct_updates, version_history
from spendgrid.schema import ITEM_COLUMNS
from spendgrid.sources.output import Output, job_output
from spendgrid.sources.stored_portfolio import StoredPortfolio
from spendgrid.sources.tables import Source, read_table


def clean_updates_frozen(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    fitted: str | None = None,
) -> DataFrame:
    """Clean each update with frozen statistics, so other rows in its batch cannot affect it.

    ``fitted`` is a directory of saved statistics. If omitted, they are first fitted on the
    portfolio and saved to the output directory. Writes ``clean_updates.parquet``.
    """
    updates_df = read_table(spark, source, "item_updates").select(
        "update_id", *ITEM_COLUMNS
    )
    with job_output(spark, output) as out:
        if fitted is None:
            CleaningStatistics.fit(read_table(spark, source, "item_master")).save(out)
        statistics = CleaningStatistics.load(Output(spark, fitted or out.location))
        return out.write_table(
            "clean_updates", statistics.clean(distinct_updates(updates_df))
        )


def upsert_item_master(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into a stored copy of the portfolio and return the merged result.

    The first run copies ``item_master`` to ``portfolio``; later runs merge into that copy. Each
    merge is atomic and idempotent. Updates without an ``item_id`` are written to
    ``updates_without_id``.
    """
    with job_output(spark, output) as out:
        portfolio = StoredPortfolio(out, read_table(spark, source, "item_master"))
        portfolio.merge(read_table(spark, source, "item_updates"))
    return portfolio.items()


def item_version_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    at: str | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history of item versions from the portfolio and its change feed.

    Writes ``item_versions.parquet``. Given a timestamp ``at``, such as 2026-02-01T12:00, returns
    the portfolio snapshot as of that time instead of the full history.
    """
    with job_output(spark, output) as out:
        items_df = read_table(spark, source, "item_master")
        updates_df = CleaningStatistics.fit(items_df).clean(
            read_table(spark, source, "item_updates")
        )
        history_df = out.write_table(
            "item_versions", version_history(items_df, updates_df)
        )
    return (
        portfolio_as_of(spark, out.location, datetime.fromisoformat(at))
        if at
        else history_df
    )


def portfolio_as_of(
    spark: SparkSession, history_dir: str, timestamp: datetime
) -> DataFrame:
    """Return the portfolio snapshot as of ``timestamp`` from the history in ``history_dir``."""
    return as_of(Output(spark, history_dir).read_table("item_versions"), timestamp)
