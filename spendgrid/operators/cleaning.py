"""Clean item rows: deduplicate, standardize text, impute missing values and cap spend outliers.

Each step processes only the item columns that are present, so a job that needs a subset can select
it first to skip the work on the rest.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from spendgrid.functions.moments import double_literal_sql
from spendgrid.functions.numbers import IQR_MULTIPLIER, double_literal, upper_fence
from spendgrid.functions.text import normalize_category
from spendgrid.operators.duplicates import keep_first
from spendgrid.operators.quantiles import (
    Quantile,
    median_filled_quantiles,
    medians,
    table_quantiles,
)
from spendgrid.runtime.files import Folder
from spendgrid.runtime.scratch import stage
from spendgrid.runtime.session import run_concurrently, create_small_dataframe
from spendgrid.schema import (
    CATEGORICALS,
    LABELLED_ITEM_COLUMNS,
    MEASURE_TYPES,
    MEASURES,
    SPEND,
    get_existing_columns,
)

# single_source_flag is a factual yes/no value, so imputing an average would be meaningless.
IMPUTED_MEASURES = tuple(name for name in MEASURES if name != "single_source_flag")

SPEND_QUARTILES = {"q1": Quantile(SPEND, 0.25), "q3": Quantile(SPEND, 0.75)}


def standardize_text(df: DataFrame, columns: Sequence[str] = CATEGORICALS) -> DataFrame:
    """Normalize the categorical columns to their canonical form."""
    return df.withColumns(
        {
            name: normalize_category(col(name))
            for name in get_existing_columns(df, columns)
        }
    )


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the mode of each text column, breaking ties by the smallest value.

    Spark's ``mode`` counts all distinct values in one task; a grouped count distributes the work.
    """
    if not columns:
        return {}
    mode_rows = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(F.expr("min_by(value, struct(-count, value))"))
        .collect()
    )
    return dict.fromkeys(columns) | dict(mode_rows)


@dataclass(frozen=True)
class CleaningStatistics:
    """Fitted imputation and capping statistics, reusable to clean new data consistently."""

    medians: dict[str, float | None]
    modes: dict[str, str | None]
    q1: float | None
    q3: float | None
    rank_error: float | None = None
    fence_width: float = IQR_MULTIPLIER

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        rank_error: float | None = None,
        fence_width: float = IQR_MULTIPLIER,
    ) -> "CleaningStatistics":
        """Fit on deduplicated, standardized rows; exact unless ``rank_error`` is set."""
        other_measures = [
            name for name in get_existing_columns(df, IMPUTED_MEASURES) if name != SPEND
        ]
        spend_stats, other_medians, column_modes = run_concurrently(
            df.sparkSession,
            [
                lambda: _spend_statistics(df, rank_error),
                lambda: medians(df, other_measures, rank_error),
                lambda: modes(df, get_existing_columns(df, CATEGORICALS)),
            ],
        )
        median, q1, q3 = spend_stats
        return cls(
            {SPEND: median, **other_medians},
            column_modes,
            q1,
            q3,
            rank_error,
            fence_width,
        )

    @classmethod
    def load(cls, folder: Folder) -> "CleaningStatistics":
        """Load statistics written by ``save``."""
        return cls(**folder.read_json("cleaning_statistics"))

    def save(self, folder: Folder) -> None:
        """Write the statistics to ``cleaning_statistics.json``."""
        folder.write_json("cleaning_statistics", asdict(self))

    @property
    def fence(self) -> float | None:
        """The upper fence at which spend is capped: ``q3 + fence_width * IQR``."""
        return (
            None if self.q1 is None else upper_fence(self.q1, self.q3, self.fence_width)
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Clean raw rows. This is stateless, so it also works on streaming DataFrames."""
        return self.repair(standardize_text(df))

    def repair(self, df: DataFrame) -> DataFrame:
        """Impute nulls, cap spend and truncate counts to integers in standardized rows."""
        repaired_columns = {
            name: coalesce(name, lit(self.modes[name]))
            for name in get_existing_columns(df, self.modes)
        }
        for name in get_existing_columns(df, MEASURES):
            data_type = MEASURE_TYPES[name]
            median = double_literal_sql(self.medians.get(name))
            expr = f"coalesce(try_cast({name} AS {data_type}), try_cast({median} AS {data_type}))"
            if name == SPEND:
                # Unlike least(), this preserves a spend that is still null.
                expr = f"if({expr} > {double_literal_sql(self.fence)}, {double_literal_sql(self.fence)}, {expr})"
            repaired_columns[name] = F.expr(expr)
        return df.withColumns(repaired_columns)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as ``(column_name, statistic, number_value, text_value)`` rows."""
        bounds = {"q1": self.q1, "q3": self.q3, "fence": self.fence}
        rows = [
            *[(name, "median", value, None) for name, value in self.medians.items()],
            *[(name, "mode", None, value) for name, value in self.modes.items()],
            *[(SPEND, statistic, value, None) for statistic, value in bounds.items()],
        ]
        schema = {
            "column_name": "string",
            "statistic": "string",
            "number_value": "double",
            "text_value": "string",
        }
        return create_small_dataframe(spark, rows, schema)


@dataclass(frozen=True)
class CleanedExtract:
    """The result of cleaning an extract, with a summary report and a cell-level audit log.

    ``kept`` holds the deduplicated rows (the first per item) with standardized text. The original
    text is preserved in ``_raw_<column>``.
    """

    raw: DataFrame
    kept: DataFrame
    statistics: CleaningStatistics

    def items(self) -> DataFrame:
        """Return the cleaned rows."""
        return self.statistics.repair(self.kept.select(*self.raw.columns))

    def report(self) -> DataFrame:
        """Summarize dropped, changed and remaining data as ``(metric, column_name, value)``."""
        columns = get_existing_columns(self.kept, LABELLED_ITEM_COLUMNS)
        remaining_nulls = " + ".join(f"count_if({name} IS NULL)" for name in columns)
        n_raw = self.raw.count()
        metrics = [
            ("raw_rows", "*", n_raw),
            ("duplicates_removed", "*", f"{n_raw} - count(*)"),
            *[
                (
                    "standardized",
                    name,
                    f"count_if(NOT _raw_{name} <=> _unfilled_{name})",
                )
                for name in get_existing_columns(self.kept, CATEGORICALS)
            ],
            *[
                ("missing", name, f"count_if(_unfilled_{name} IS NULL)")
                for name in columns
            ],
            ("fence", SPEND, "max(_fence)"),
            ("capped", SPEND, f"count_if(_unfilled_{SPEND} > _fence)"),
            ("final_rows", "*", "count(*)"),
            ("remaining_nulls", "*", remaining_nulls),
        ]
        entries = ", ".join(
            f"struct('{metric}' AS metric, '{name}' AS column_name, double({value}) AS value)"
            for metric, name, value in metrics
        )
        return (
            self._before_and_after(columns)
            .withColumn("_fence", double_literal(self.statistics.fence))
            .agg(F.expr(f"array({entries}) AS entries"))
            .selectExpr("inline(entries)")
            .filter("metric != 'missing' OR value > 0")
        )

    def audit(self, row_id: str) -> DataFrame:
        """Return one row per changed cell, with the old value, new value and cleaning action."""
        columns = get_existing_columns(self.kept, (*CATEGORICALS, *MEASURES))
        changes = ", ".join(map(_audit_entry_sql, columns))
        return (
            self._before_and_after(columns)
            .selectExpr(row_id, f"inline(array({changes}))")
            .filter("action IS NOT NULL")
        )

    def _before_and_after(self, columns: Sequence[str]) -> DataFrame:
        """Return the cleaned rows with their pre-repair values in ``_unfilled_<column>``."""
        snapshot_exprs = [f"{name} AS _unfilled_{name}" for name in columns]
        return self.statistics.repair(self.kept.selectExpr("*", *snapshot_exprs))


def clean_items(
    raw_df: DataFrame,
    order_by: Sequence[str] = ("row_id",),
    rank_error: float | None = None,
    fence_width: float = IQR_MULTIPLIER,
) -> CleanedExtract:
    """Clean an extract with statistics fitted on the extract itself.

    Deduplicates on ``item_id``, keeping the first row by ``order_by``. This is the only shuffle of
    the full rows; its result is staged so that each statistic reads only the columns it needs.
    """
    deduplicated_df = keep_first(raw_df, ["item_id"], order_by)
    raw_text_exprs = [
        f"{name} AS _raw_{name}" for name in get_existing_columns(raw_df, CATEGORICALS)
    ]
    standardized_df = stage(
        standardize_text(deduplicated_df.selectExpr("*", *raw_text_exprs)), "kept-items"
    )
    return CleanedExtract(
        raw_df,
        standardized_df,
        CleaningStatistics.fit(standardized_df, rank_error, fence_width),
    )


def _audit_entry_sql(name: str) -> str:
    """Build the SQL for a column's audit entry, which is null if the value is unchanged."""
    if name in CATEGORICALS:
        old_column = f"_raw_{name}"
        default_action = "standardized"
        texts = (old_column, name)
        numbers = ("NULL", "NULL")
    else:
        old_column = f"_unfilled_{name}"
        default_action = "capped" if name == SPEND else "truncated"
        texts = ("NULL", "NULL")
        numbers = (old_column, name)
    action = f"if(_unfilled_{name} IS NULL AND {name} IS NOT NULL, 'imputed', '{default_action}')"
    return f"""if({old_column} <=> {name}, NULL, struct('{name}' AS column_name, {action} AS action,
        string({texts[0]}) AS old_text, string({texts[1]}) AS new_text,
        double({numbers[0]}) AS old_number, double({numbers[1]}) AS new_number))"""


def _spend_statistics(
    df: DataFrame, rank_error: float | None
) -> Sequence[float | None]:
    """Return the median spend, followed by Q1 and Q3 computed after median imputation."""
    if rank_error is None:
        return median_filled_quantiles(
            df, SPEND, [quartile.p for quartile in SPEND_QUARTILES.values()]
        )
    median = medians(df, [SPEND], rank_error)[SPEND]
    imputed_df = df.select(coalesce(SPEND, double_literal(median)).alias(SPEND))
    return median, *table_quantiles(
        imputed_df, list(SPEND_QUARTILES.values()), rank_error
    )
