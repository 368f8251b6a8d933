"""Feature engineering for items: derived measures, one-hot indicators and label encoding."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat_ws,
    count,
    expr,
    lit,
    size,
    when,
)

from spendgrid.functions.numbers import look_up
from spendgrid.functions.quadrants import class_code, class_name
from spendgrid.operators.ranking import number_rows
from spendgrid.runtime.files import Folder, exists
from spendgrid.runtime.session import create_small_dataframe
from spendgrid.schema import (
    LABEL,
    MEASURES,
    get_existing_columns,
    quote_identifier,
    require_columns,
)

# Standardized names of the categories that usually account for a large share of spend.
HIGH_VALUE_CATEGORIES = (
    "Raw Materials",
    "Electronics",
    "It Hardware",
    "Professional Services",
)

# The ratios are null when there are zero suppliers, and the log is null when spend <= -1.
DERIVED_FEATURES = {
    "spend_per_supplier": "try_divide(annual_spend_usd, num_qualified_suppliers)",
    "log_annual_spend": "log1p(annual_spend_usd)",
    "supplier_scarcity_score": "try_divide(1D, num_qualified_suppliers)",
    "risk_exposure_index": "(geopolitical_risk_index + market_volatility_index) / 2",
}
HIGH_VALUE_FLAG = "high_value_category_flag"
NUMERIC_FEATURES = (*MEASURES, *DERIVED_FEATURES, HIGH_VALUE_FLAG)

# Inclusive upper bounds, in days, of the Fast and Medium buckets. A null lead time is Slow.
LEAD_TIME_EDGES = (15.0, 35.0)

# Maps each indicator group's prefix to its source column. Supplier names are excluded because their
# cardinality is too high for a model to learn from.
_CATEGORICAL_COLUMNS = {
    "cat": "category",
    "region": "region",
    "contract": "contract_type",
}
INDICATOR_GROUPS = (*_CATEGORICAL_COLUMNS, "leadtime")
REQUIRED_COLUMNS = (*MEASURES, *_CATEGORICAL_COLUMNS.values())

# Each distinct value adds a dimension to every feature vector, so the vocabulary size is limited.
VOCABULARY_SIZE_CONFIG_KEY = "spark.spendgrid.maxVocabularySize"
DEFAULT_VOCABULARY_SIZE = 100_000

_VALUE_COUNTS_SCHEMA = "group string, value string, n_items bigint"


def value_counts(
    items_df: DataFrame, lead_time_edges: Sequence[float] = LEAD_TIME_EDGES
) -> DataFrame:
    """Return ``(group, value, n_items)`` counts for every indicator value and every class."""
    groups = {**_grouped_values(lead_time_edges), "class": col(LABEL)}
    return (
        items_df.select(*[value.alias(group) for group, value in groups.items()])
        .unpivot([], None, "group", "value")
        .filter("value IS NOT NULL")
        .groupBy("group", "value")
        .agg(count("*").alias("n_items"))
    )


def build_vocabulary_table(counts_df: DataFrame) -> DataFrame:
    """Union ``value_counts`` with the numeric features and add ``kind``, ``position`` and ``name``.

    Positions follow the same order as ``Vocabulary``, but the table has no size limit.
    """
    numeric_rows = [("feature", name, i) for i, name in enumerate(NUMERIC_FEATURES)]
    schema = {"kind": "string", "name": "string", "order": "int"}
    is_class = col("group") == "class"
    group_order = {
        group: len(numeric_rows) + i for i, group in enumerate(INDICATOR_GROUPS)
    }
    categorical_df = counts_df.select(
        when(is_class, "class").otherwise("feature").alias("kind"),
        concat_ws("_", when(~is_class, col("group")), "value").alias("name"),
        look_up(group_order, col("group")).alias("order"),
        "*",
    )
    numeric_df = create_small_dataframe(counts_df.sparkSession, numeric_rows, schema)
    entries_df = numeric_df.unionByName(categorical_df, allowMissingColumns=True)
    numbered_df = number_rows(entries_df, ["order", "value"], "position", by=["kind"])
    return numbered_df.selectExpr(
        "kind", "int(position - 1) AS position", "name", *counts_df.columns
    )


@dataclass(frozen=True)
class Vocabulary:
    """The categorical levels and class labels used for encoding, with their frequencies.

    Both are sorted by code point and fixed at fit time, so new data gets feature vectors of the
    same width and order. The high-value categories and lead-time edges are also fixed at fit time.
    """

    levels: dict[str, dict[str, int]]
    class_sizes: dict[str, int]
    high_value_categories: list[str]
    lead_time_edges: list[float]

    @classmethod
    def fit(
        cls,
        items_df: DataFrame,
        high_value_categories: Sequence[str] = HIGH_VALUE_CATEGORIES,
        max_size: int | None = None,
        lead_time_edges: Sequence[float] = LEAD_TIME_EDGES,
    ) -> "Vocabulary":
        """Fit the vocabulary on cleaned items that are fully or partially labelled.

        Raises ``ValueError`` if there are more than ``max_size`` distinct values. The limit
        defaults to ``spark.spendgrid.maxVocabularySize``.
        """
        levels, class_sizes = _collect_value_counts(
            value_counts(items_df, lead_time_edges), max_size
        )
        return cls(
            levels, class_sizes, list(high_value_categories), list(lead_time_edges)
        )

    @classmethod
    def load(cls, folder: Folder) -> "Vocabulary":
        """Load a vocabulary written by ``save``.

        Falls back to ``build_vocabulary_table`` output stored in ``vocabulary.json``.
        """
        if not exists(folder.spark, folder.path("features.json")):
            counts_df = folder.spark.read.schema(_VALUE_COUNTS_SCHEMA).json(
                folder.path("vocabulary.json")
            )
            return cls(
                *_collect_value_counts(counts_df),
                list(HIGH_VALUE_CATEGORIES),
                list(LEAD_TIME_EDGES),
            )
        features = folder.read_json("features")
        classes = folder.read_json("classes")
        edges = features.get("lead_time_edges", list(LEAD_TIME_EDGES))
        return cls(
            features["levels"],
            classes["sizes"],
            features["high_value_categories"],
            edges,
        )

    def save(self, folder: Folder) -> None:
        """Write the vocabulary and its ordered names to ``features.json`` and ``classes.json``."""
        features = {
            "names": self.feature_names,
            "levels": self.levels,
            "high_value_categories": self.high_value_categories,
            "lead_time_edges": self.lead_time_edges,
        }
        folder.write_json("features", features)
        folder.write_json("classes", {"names": self.classes, "sizes": self.class_sizes})

    @property
    def classes(self) -> list[str]:
        """The class names, indexed by ``target`` value."""
        return list(self.class_sizes)

    @property
    def indicator_sizes(self) -> dict[str, int]:
        """The training item count for each indicator name, in feature order."""
        return {
            f"{group}_{value}": n_items
            for group, values in self.levels.items()
            for value, n_items in values.items()
        }

    @property
    def feature_names(self) -> list[str]:
        """All feature names, in model input order."""
        return [*NUMERIC_FEATURES, *self.indicator_sizes]

    def encode(
        self, items_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Build a feature table of passthrough columns, numerics, ``indicators`` and ``target``.

        An out-of-vocabulary value is encoded as all zeros within its group. ``target`` is null if
        the label is null or unseen, or if the input has no label column.
        """
        require_columns(
            items_df, [*passthrough_columns, *REQUIRED_COLUMNS], "the table to encode"
        )
        encoded_columns = {
            f"_{group}": class_code(value, list(self.levels[group]))
            for group, value in _grouped_values(self.lead_time_edges).items()
        }
        indicators = ", ".join(
            _one_hot_sql(f"_{group}", len(values))
            for group, values in self.levels.items()
        )
        label = (
            col(LABEL)
            if get_existing_columns(items_df, [LABEL])
            else lit(None).cast("string")
        )
        is_high_value = col("category").isin(self.high_value_categories)
        encoded_columns[HIGH_VALUE_FLAG] = when(is_high_value, 1).otherwise(0)
        encoded_columns["target"] = class_code(label, self.classes)
        return items_df.withColumns(encoded_columns).selectExpr(
            *passthrough_columns,
            *MEASURES,
            *[f"{formula} AS {name}" for name, formula in DERIVED_FEATURES.items()],
            HIGH_VALUE_FLAG,
            f"concat({indicators}) AS indicators",
            "target",
        )

    def with_categoricals(self, features_df: DataFrame) -> DataFrame:
        """Restore the categorical columns by decoding the one-hot ``indicators``."""
        decoded_columns, start = {}, 1
        for group, column in _CATEGORICAL_COLUMNS.items():
            values = list(self.levels[group])
            position = array_position(F.slice("indicators", start, len(values)), 1) - 1
            decoded_columns[column], start = class_name(
                position.cast("int"), values
            ), start + len(values)
        return features_df.withColumns(decoded_columns)

    def spread_indicators(self, features_df: DataFrame) -> DataFrame:
        """Expand the ``indicators`` array into named columns for inspection and export."""
        indicator_exprs = [
            f"indicators[{i}] AS {name}" for i, name in enumerate(self._column_names())
        ]
        index = features_df.columns.index("indicators")
        return features_df.selectExpr(
            *features_df.columns[:index],
            *indicator_exprs,
            *features_df.columns[index + 1 :],
        )

    def _column_names(self) -> list[str]:
        """Return quoted column names, numbering case variants because Spark is case-insensitive."""
        seen, names = Counter(), []
        for name in self.indicator_sizes:
            seen[name.lower()] += 1
            unique_name = (
                name if seen[name.lower()] == 1 else f"{name} #{seen[name.lower()]}"
            )
            names.append(quote_identifier(unique_name))
        return names


def feature_array(fill_value: float | None = None) -> Column:
    """Assemble all features into an array of doubles, replacing nulls with ``fill_value``."""
    fill_sql = "NULL" if fill_value is None else f"{fill_value!r}D"
    numeric_sql = ", ".join(
        f"coalesce(double({name}), {fill_sql})" for name in NUMERIC_FEATURES
    )
    return expr(f"concat(array({numeric_sql}), cast(indicators AS array<double>))")


def count_unseen_groups() -> Column:
    """Count the indicator groups that are all zeros in a feature table row."""
    return len(INDICATOR_GROUPS) - size(array_remove("indicators", 0))


def lead_time_bucket(edges: Sequence[float] = LEAD_TIME_EDGES) -> Column:
    """Bucket lead time as ``Fast``, ``Medium`` or ``Slow``. Upper edges are inclusive."""
    (fast_max, medium_max), days = edges, col("avg_lead_time_days")
    return (
        when(days <= fast_max, "Fast")
        .when(days <= medium_max, "Medium")
        .otherwise("Slow")
    )


def _grouped_values(lead_time_edges: Sequence[float]) -> dict[str, Column]:
    source_columns = map(col, _CATEGORICAL_COLUMNS.values())
    return dict(
        zip(
            INDICATOR_GROUPS,
            [*source_columns, lead_time_bucket(lead_time_edges)],
            strict=True,
        )
    )


def _one_hot_sql(position: str, width: int) -> str:
    """Build the SQL for a one-hot array of length ``width``; all zeros if ``position`` is null."""
    segments = f"array_repeat(0, {position}), array(1), array_repeat(0, {width - 1} - {position})"
    return f"coalesce(concat({segments}), array_repeat(0, {width}))"


def _collect_value_counts(
    counts_df: DataFrame, max_size: int | None = None
) -> tuple[dict, dict[str, int]]:
    """Collect per-group value counts and class counts to the driver, sorted by value."""
    configured_limit = counts_df.sparkSession.conf.get(
        VOCABULARY_SIZE_CONFIG_KEY, str(DEFAULT_VOCABULARY_SIZE)
    )
    max_size = max_size or int(configured_limit)
    rows = counts_df.filter("value IS NOT NULL").take(max_size + 1)
    if len(rows) > max_size:
        raise ValueError(
            f"cannot encode more than {max_size} distinct categorical values; "
            f"raise max_size or {VOCABULARY_SIZE_CONFIG_KEY}"
        )
    levels = {group: {} for group in (*INDICATOR_GROUPS, "class")}
    for group, value, n_items in sorted(rows):
        levels[group][value] = n_items
    return levels, levels.pop("class")
