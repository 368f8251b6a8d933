"""Tests for distributed row numbering, lag and percentile ranks, compared against pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from spendgrid.operators.ranking import (
    number_rows,
    with_estimated_percentile_ranks,
    with_percentile_ranks,
    with_lag,
)
from tests.support import column, items, setting, without_broadcasts

RANKED_COLUMNS = ("spend", "flag")


@pytest.fixture(scope="module")
def frame():
    """Build skewed data: half of the rows are in one group and a third share one spend value."""
    rng, n = np.random.default_rng(5), 6000
    spend = np.where(rng.random(n) < 1 / 3, 2.0, rng.lognormal(0, 2, n))
    return pd.DataFrame(
        {
            "id": rng.permutation(n),
            "group": rng.choice(["hot", "a", "b", None], n, p=[0.5, 0.3, 0.001, 0.199]),
            "spend": np.where(rng.random(n) < 0.1, np.nan, spend),
            "flag": rng.choice([0.0, -0.0, 1.0], n),
        }
    )


@pytest.fixture
def rows(spark, frame):
    """Yield ``frame`` as a Spark DataFrame with partition coalescing disabled.

    AQE would otherwise coalesce a table this small into a single partition.
    """
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield spark.createDataFrame(pa.Table.from_pandas(frame))


def sort_by_id(df):
    pdf = df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()
    return pdf.sort_values("id").reset_index(drop=True)


def assert_ranks(result, frame, tolerance):
    for name in RANKED_COLUMNS:
        expected = 100 * sort_by_id(frame)[name].rank(pct=True)
        np.testing.assert_allclose(
            sort_by_id(result)[f"{name}_rank"], expected, rtol=0, atol=tolerance
        )


def make_rank_inputs():
    return {f"{name}_rank": col(name) for name in RANKED_COLUMNS}


def test_row_numbers_within_groups(rows, frame):
    result = sort_by_id(number_rows(rows, ["id"], "n", by=["group"], size_as="size"))
    groups = sort_by_id(frame).groupby("group", dropna=False)
    assert result["n"].tolist() == (groups.cumcount() + 1).tolist()
    assert result["size"].tolist() == groups["id"].transform("size").tolist()


def test_global_row_numbers(spark, rows, frame):
    with without_broadcasts(spark):
        assert sort_by_id(number_rows(rows, ["id"], "n"))["n"].tolist() == list(
            range(1, len(frame) + 1)
        )


def test_lag_crosses_partitions_but_not_groups(rows, frame):
    result = sort_by_id(with_lag(rows, ["group"], ["id"], {"before": "id"}))
    expected = sort_by_id(frame).groupby("group", dropna=False)["id"].shift()
    np.testing.assert_array_equal(result["before"], expected)


def test_percentile_ranks_below_broadcast_limit(rows, frame):
    assert_ranks(with_percentile_ranks(rows, make_rank_inputs()), frame, 1e-10)


def test_percentile_ranks_above_broadcast_limit(spark, rows, frame):
    with without_broadcasts(spark):
        assert_ranks(
            with_percentile_ranks(rows, make_rank_inputs(), max_broadcast=1),
            frame,
            1e-10,
        )


def test_percentile_ranks_with_join_key(rows, frame):
    result = with_percentile_ranks(
        rows, make_rank_inputs(), max_broadcast=1, key=rows.columns[0]
    )
    assert result.columns == [*rows.columns, *make_rank_inputs()]
    assert_ranks(result, frame, 1e-10)


def test_estimated_ranks_are_within_error_bound(rows, frame):
    assert_ranks(
        with_estimated_percentile_ranks(rows, make_rank_inputs(), 0.5), frame, 0.5
    )


@pytest.mark.parametrize(
    "rank", [with_percentile_ranks, with_estimated_percentile_ranks]
)
@pytest.mark.parametrize(
    ("spends", "expected"),
    [
        ([10.0, 20.0, 20.0, None, 30.0], [25, 62.5, 62.5, None, 100]),
        ([5.0], [100]),
        ([None, None], [None, None]),
    ],
)
def test_percentile_ranks_on_small_inputs(spark, rank, spends, expected):
    result = rank(
        items(spark, annual_spend_usd=spends), {"rank": col("annual_spend_usd")}
    )
    assert column(result, "rank") == expected
