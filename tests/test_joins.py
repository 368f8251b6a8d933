"""Test that broadcast and salted lookup joins return the same rows."""

import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    spark_partition_id,
)

from spendgrid.operators.joins import join_lookup
from spendgrid.runtime.scratch import stage
from tests.support import get_physical_plan, setting, without_broadcasts

N_ROWS = 90_000


@pytest.fixture(scope="module")
def rows(spark):
    """Build a skewed DataFrame where a third of the join keys are 0 and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(N_ROWS).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def lookup(spark):
    lookup_df = spark.range(-1, N_ROWS // 2).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS value"
    )
    return stage(lookup_df, "lookup")


def assert_join_result(joined_df, how):
    is_mismatch = expr(
        f"NOT value <=> if(key >= {N_ROWS // 2}, NULL, coalesce(key, -1) * 2)"
    )
    n_expected = N_ROWS if how == "left" else N_ROWS * 5 // 6
    counts = joined_df.agg(
        count("*"), count_distinct("id"), count_if(is_mismatch)
    ).first()
    assert tuple(counts) == (n_expected, n_expected, 0)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_small_lookup_is_broadcast(rows, lookup, how):
    joined_df = join_lookup(rows, lookup, ["key"], how)
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_join_result(joined_df, how)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_returns_expected_rows(spark, rows, lookup, how):
    with without_broadcasts(spark):
        assert_join_result(
            join_lookup(rows, lookup, ["key"], how, rows_per_salt=500), how
        )


def test_salting_spreads_hot_keys_across_partitions(spark, rows, lookup):
    with without_broadcasts(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = join_lookup(rows, lookup, ["key"], rows_per_salt=500)
        partition_counts_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(n_rows for _, n_rows in partition_counts_df.collect()) < N_ROWS / 4
