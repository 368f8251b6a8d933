"""Daily data quality and model metrics reports that handle arbitrarily late data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
)

from spendgrid.functions.numbers import double_literal
from spendgrid.functions.quadrants import QUADRANTS
from spendgrid.functions.scores import accuracy, is_usable, macro_f1
from spendgrid.functions.text import is_missing_text
from spendgrid.operators.cleaning import CleaningStatistics
from spendgrid.runtime.session import run_concurrently
from spendgrid.schema import CATEGORICALS, MEASURES, SPEND
from spendgrid.sources.incremental import BatchLog
from spendgrid.sources.output import Output, job_output
from spendgrid.sources.tables import Source, read_table
from spendgrid.streaming.feed import (
    is_new_key,
    read_table_stream,
    run_stream,
    with_batch_timestamp,
)

_ISSUE_COUNTERS = (
    "n_late",
    "n_missing_id",
    "n_missing_measure",
    "n_missing_text",
    "n_above_fence",
)
_COUNTERS = ("n_updates", "n_repeats", *_ISSUE_COUNTERS)

QUALITY_TYPES = {"change_day": "date", **dict.fromkeys(_COUNTERS, "bigint")}

METRIC_TYPES = {
    "model_name": "string",
    "scored_day": "date",
    "n_scored": "bigint",
    "n_unusable": "bigint",
    "accuracy": "double",
    "f1_macro": "double",
    "running_accuracy": "double",
}


def stream_daily_quality(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count the feed's duplicates, late rows, missing values and high spend outliers by change day.

    Each batch writes a full snapshot of the report to ``daily_quality``.
    """

    def fit(folder: Output) -> None:
        CleaningStatistics.fit(
            read_table(spark, source, "item_master").select(SPEND)
        ).save(folder)

    with job_output(spark, output) as out:
        stats_folder, updates_df = run_concurrently(
            spark,
            [
                lambda: out.once("fitted", fit),
                lambda: read_table_stream(source, "item_updates", out, files_per_batch),
            ],
        )
        report_log = BatchLog(spark, out.claim("daily_quality"), QUALITY_TYPES)

        def update_report(counts_df: DataFrame, batch_id: int) -> None:
            report_log.append(
                batch_id,
                _merge_quality_report(report_log.latest(before=batch_id), counts_df),
            )

        upper_fence = CleaningStatistics.load(stats_folder).fence
        run_stream(
            _aggregate_quality_counts(updates_df, upper_fence),
            out,
            "update",
            update_report,
        )
    return report_log.latest()


def stream_model_metrics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each model's daily accuracy, daily macro-F1 and cumulative accuracy.

    The state holds a few counters per model and day. Each batch writes a full snapshot of the
    report to ``model_metrics``.
    """
    n_classes = len(QUADRANTS)
    is_valid = is_usable(n_classes)
    window = Window.partitionBy("model_name").orderBy("scored_day")
    running_accuracy = try_divide(
        F.sum("n_correct").over(window), F.sum("n_scored").over(window)
    )
    with job_output(spark, output) as out:
        report_log = BatchLog(spark, out.claim("model_metrics"), METRIC_TYPES)
        daily_metrics_df = (
            read_table_stream(source, "holdout_predictions", out, files_per_batch)
            .withColumns(
                {name: when(is_valid, col(name)) for name in ("target", "prediction")}
            )
            .groupBy("model_name", to_date("scored_at").alias("scored_day"))
            .agg(
                expr("count(target) AS n_scored"),
                expr("count_if(target IS NULL) AS n_unusable"),
                expr("count_if(target = prediction) AS n_correct"),
                accuracy().alias("accuracy"),
                macro_f1(n_classes).alias("f1_macro"),
            )
        )

        def write_report(report_df: DataFrame, batch_id: int) -> None:
            report_log.append(
                batch_id, report_df.withColumn("running_accuracy", running_accuracy)
            )

        run_stream(daily_metrics_df, out, "complete", write_report)
    return report_log.latest()


def _build_issue_conditions(upper_fence: float | None) -> dict[str, Column]:
    """Map each data quality issue counter to its predicate on a raw update."""
    conditions = (
        to_date("extracted_at") > to_date("changed_at"),
        col("item_id").isNull(),
        expr(" OR ".join(f"{name} IS NULL" for name in MEASURES)),
        greatest(*[is_missing_text(col(name)) for name in CATEGORICALS]),
        col(SPEND) > double_literal(upper_fence),
    )
    return dict(zip(_ISSUE_COUNTERS, conditions, strict=True))


def _aggregate_quality_counts(
    updates_df: DataFrame, upper_fence: float | None
) -> DataFrame:
    """Emit each batch's new updates with their issue flags, plus cumulative row counts per day.

    The daily totals are the rows with a null ``update_id``.
    """
    day = to_date(coalesce("changed_at", "extracted_at")).alias("change_day")
    flags = [
        condition.alias(name)
        for name, condition in _build_issue_conditions(upper_fence).items()
    ]
    rollup_key = explode(array("update_id", lit(None))).alias("update_id")
    return (
        with_batch_timestamp(updates_df.select(day, *flags, rollup_key))
        .groupBy("change_day", "update_id")
        .agg(
            is_new_key().alias("is_new"),
            count("*").alias("n_rows"),
            *[F.max(name).alias(name) for name in _ISSUE_COUNTERS],
        )
        .filter("is_new OR update_id IS NULL")
    )


def _merge_quality_report(report_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Merge one batch into the report. Daily row totals are replaced; other counts are summed."""
    increments_df = counts_df.selectExpr(
        "change_day",
        "if(update_id IS NULL, n_rows, 0) AS n_rows",
        "if(update_id IS NULL, 0, 1) AS n_updates",
        *[
            f"if(update_id IS NOT NULL AND {name}, 1, 0) AS {name}"
            for name in _ISSUE_COUNTERS
        ],
    )
    previous_df = report_df.withColumn("n_rows", expr("n_updates + n_repeats")).drop(
        "n_repeats"
    )
    return (
        previous_df.unionByName(increments_df)
        .groupBy("change_day")
        .agg(
            expr("max(n_rows) - sum(n_updates) AS n_repeats"),
            *[F.sum(name).alias(name) for name in ("n_updates", *_ISSUE_COUNTERS)],
        )
    )
