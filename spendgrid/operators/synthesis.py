"""Inject controlled data quality issues into clean items to generate test data for other jobs."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    sequence,
    upper,
    when,
)

from spendgrid.functions.draws import DEFAULT_SEED, KeyedRandom
from spendgrid.operators.ranking import number_rows
from spendgrid.operators.sampling import SampleQuota, independent_samples
from spendgrid.schema import SPEND


@dataclass(frozen=True)
class CorruptionConfig:
    """Rates and counts of the data quality issues to inject into an extract."""

    missing_shares: Mapping[str, float] = field(
        default_factory=lambda: {
            "avg_lead_time_days": 0.025,
            "quality_defect_rate_pct": 0.02,
            "region": 0.01,
            "geopolitical_risk_index": 0.015,
        }
    )
    misspelt_columns: tuple[str, ...] = ("category", "region")
    upper_case_chance: float = 0.15
    lower_case_chance: float = 0.15
    padding_chance: float = 0.05
    n_duplicates: int = 60
    n_entry_errors: int = 8
    entry_error_factor: float = 100.0


def corrupt_items(
    items: DataFrame, config: CorruptionConfig | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a corrupted, randomly ordered extract with a zero-based ``row_id``.

    ``items`` must be clean and have unique ids. Nulls and text formatting errors are injected
    before duplication, so both copies of an item share them. Data entry errors are injected
    afterwards, so copies can differ in spend and it matters which one deduplication keeps.
    """
    config = config or CorruptionConfig()
    n_items = items.count()
    item_rng = KeyedRandom("item_id", seed)
    row_rng = KeyedRandom("_row_key", seed)

    quotas = {
        f"missing:{name}": SampleQuota(
            math.floor(Fraction(str(share)) * n_items), n_items
        )
        for name, share in config.missing_shares.items()
    }
    quotas["duplicate"] = SampleQuota(min(config.n_duplicates, n_items), n_items)
    is_sampled = independent_samples(items, item_rng, quotas)
    nullify_exprs = {
        name: when(~is_sampled[f"missing:{name}"], col(name))
        for name in config.missing_shares
    }
    corrupted_df = (
        items.withColumns(nullify_exprs)
        .withColumns(
            {
                name: _corrupt_text(name, item_rng, config)
                for name in config.misspelt_columns
            }
        )
        .withColumn(
            "_copy", explode(sequence(lit(0), is_sampled["duplicate"].cast("int")))
        )
        .withColumn("_row_key", concat_ws(":", "_copy", "item_id"))
    )

    n_rows = n_items + quotas["duplicate"].size
    error_quotas = {
        "entry_error": SampleQuota(min(config.n_entry_errors, n_rows), n_rows)
    }
    is_error = independent_samples(corrupted_df, row_rng, error_quotas)["entry_error"]
    factor = when(is_error, config.entry_error_factor).otherwise(1.0)
    corrupted_df = corrupted_df.withColumns(
        {SPEND: col(SPEND) * factor, "_order": row_rng.uniform("order")}
    )
    numbered_df = number_rows(corrupted_df, ["_order", "_row_key"], "_number")
    return numbered_df.selectExpr("_number - 1 AS row_id", *items.columns)


def _corrupt_text(column: str, rng: KeyedRandom, config: CorruptionConfig) -> Column:
    text = col(column)
    random_value = rng.uniform(f"spelling:{column}")
    case_change_prob = config.upper_case_chance + config.lower_case_chance
    return (
        when(random_value < config.upper_case_chance, upper(text))
        .when(random_value < case_change_prob, lower(text))
        .when(
            random_value < case_change_prob + config.padding_chance,
            concat(lit(" "), text, lit(" ")),
        )
        .otherwise(text)
    )
