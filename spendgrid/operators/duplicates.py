"""Deduplicate rows by key.

``dropDuplicates`` keeps an arbitrary row; these functions choose one by an explicit ordering. Each
input partition is reduced to one row per key before the shuffle, so even a heavily skewed key
shuffles only one row per partition. Null keys are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    min_by,
    size,
    struct,
)

from spendgrid.operators.joins import join_lookup


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key. Spark plans this as a top-1 before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, treating nulls in ``order_by`` as the smallest values."""
    return keep_first(rows, keys, [desc_nulls_last(column) for column in order_by])


def keep_first_counted(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key with the key's row count as ``n_copies``. Supports streaming."""
    payload = struct(*[column for column in rows.columns if column not in keys])
    return (
        rows.groupBy(*keys)
        .agg(
            min_by(payload, struct(*order_by)).alias("_first"),
            count("*").alias("n_copies"),
        )
        .select(*keys, "_first.*", "n_copies")
        .select(*rows.columns, "n_copies")
    )


def get_dropped_duplicates(
    rows: DataFrame, deduplicated_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the rows that ``keep_first_counted`` dropped to produce ``deduplicated_df``.

    Adds ``kept_row_id``, ``differing_columns`` (in schema order) and ``is_exact_copy``.
    """
    value_columns = [column for column in rows.columns if column not in (key, row_id)]
    duplicate_keys_df = deduplicated_df.filter("n_copies > 1")
    kept_row_columns = [
        col(row_id).alias("kept_row_id"),
        struct(*value_columns).alias("_kept"),
    ]
    key_counts_df = duplicate_keys_df.select(key, col("n_copies").alias("n_rows"))
    joined_df = join_lookup(
        rows,
        duplicate_keys_df.select(key, *kept_row_columns),
        [key],
        "inner",
        key_counts_df,
    )
    differing_columns_sql = ", ".join(
        f"if(`{column}` <=> _kept.`{column}`, NULL, '{column}')"
        for column in value_columns
    )
    return (
        joined_df.filter(col(row_id) != col("kept_row_id"))
        .withColumn(
            "differing_columns", expr(f"array_compact(array({differing_columns_sql}))")
        )
        .withColumn("is_exact_copy", size("differing_columns") == 0)
        .drop("_kept")
    )
