"""Null-safe joins and skew-tolerant lookup joins for large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spendgrid.runtime.scratch import stage_summary
from spendgrid.runtime.sizing import fits_broadcast

# Target number of rows per salt bucket when splitting a hot key across tasks.
ROWS_PER_SALT = 250_000

# Caps the size of the broadcast hot-key table. Any key beyond the cap has under 0.1% of the rows.
MAX_HOT_KEYS = 1_000

_SKEW_SAMPLE_FRACTION = 0.001


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe equality, keeping the left side's join key columns."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per join key, using null-safe equality.

    ``lookup`` should be a stored or staged table so that its size is known. A small lookup is
    broadcast, which avoids shuffling ``df``. Otherwise both sides are shuffled, hot keys are
    salted, and their lookup rows are replicated for each salt. The salt is a hash of the row, so it
    is deterministic across task retries; ``df`` should include a row ID for an even distribution.

    Hot keys are detected from ``key_counts`` (the join keys plus ``n_rows``) if provided, or else
    from a sample of ``df``. They affect only partition balance, never the result.
    ``how`` must be ``left`` or ``inner``.
    """
    if fits_broadcast(lookup):
        return join_null_safe(df, broadcast(lookup), on, how)

    if key_counts is None:
        sample = df.select(*on).sample(_SKEW_SAMPLE_FRACTION, seed=0)
        key_counts = sample.groupBy(*on).agg(
            (count("*") / _SKEW_SAMPLE_FRACTION).alias("n_rows")
        )
    hot_keys = stage_summary(
        key_counts.filter(col("n_rows") > rows_per_salt)
        .orderBy(desc("n_rows"))
        .limit(MAX_HOT_KEYS)
        .select(*on, ceil(col("n_rows") / rows_per_salt).alias("_salts")),
        "hot-keys",
    )
    n_salts = coalesce("_salts", lit(1))
    salted_df = join_null_safe(df, broadcast(hot_keys), on, "left").select(
        *df.columns, pmod(xxhash64(*df.columns), n_salts).alias("_salt")
    )
    replicated_lookup = join_null_safe(lookup, broadcast(hot_keys), on, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return join_null_safe(salted_df, replicated_lookup, [*on, "_salt"], how).drop(
        "_salt"
    )
