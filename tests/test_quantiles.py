"""Test exact quantiles against NumPy, using small buffers to force bracket narrowing."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendgrid.operators import sketches
from spendgrid.operators.quantiles import (
    Quantile,
    _with_brackets,
    aggregate_quantiles,
    median_filled_quantiles,
    table_quantiles,
)
from spendgrid.runtime.session import create_small_dataframe
from tests.support import without_broadcasts

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "long tail": RNG.lognormal(9, 3, 2001),
    "both signs": RNG.normal(0, 1, 2000),
    "tight cluster": 1e9 + RNG.random(2000) * 1e-3,
    "a third tied": np.concatenate([np.full(700, 5.0), 5 + RNG.normal(0, 1e-6, 1300)]),
    "gap at the middle": np.concatenate(
        [RNG.random(1000) - 1e300, RNG.random(1000) * 1e300]
    ),
    "constant": np.full(500, 0.1),
    "zeros and tiny": np.array([0.0, -0.0, 5e-324, -5e-324, 1e-310] * 100),
    "single": np.array([7.0]),
    None: np.arange(100.0),
}
PROBABILITIES = {
    "least": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "p99": 0.99,
    "most": 1.0,
}
QUANTILES = {name: Quantile("value", p) for name, p in PROBABILITIES.items()}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (shape, value)
        for shape, samples in DISTRIBUTIONS.items()
        for value in [*samples.tolist(), None]
    ]
    rows += [("all null", None)] * 50
    return create_small_dataframe(spark, rows, {"shape": "string", "value": "double"})


def expected_quantiles(shape):
    return pytest.approx(
        np.quantile(DISTRIBUTIONS[shape], list(PROBABILITIES.values())).tolist(),
        rel=1e-14,
        abs=0,
    )


def collect_grouped_quantiles(df, max_buffered):
    rows = aggregate_quantiles(
        df, QUANTILES, ["shape"], max_buffered=max_buffered
    ).collect()
    return {row.shape: list(row[1:]) for row in rows}


@pytest.mark.parametrize("max_buffered", [5, 1000, 10**6])
def test_grouped_quantiles_match_numpy(values, max_buffered):
    expected = {shape: expected_quantiles(shape) for shape in DISTRIBUTIONS} | {
        "all null": [None] * len(PROBABILITIES)
    }
    assert collect_grouped_quantiles(values, max_buffered) == expected


def test_grouped_quantiles_do_not_require_broadcast(spark, values):
    with without_broadcasts(spark):
        assert collect_grouped_quantiles(values, 100) == collect_grouped_quantiles(
            values, 10**6
        )


@pytest.mark.parametrize("shape", ["long tail", "a third tied", "gap at the middle"])
def test_global_quantiles_match_numpy(values, shape):
    df = values.filter(col("shape") == shape)
    assert list(
        aggregate_quantiles(df, QUANTILES, max_buffered=5).first()
    ) == expected_quantiles(shape)


def test_bracket_size_does_not_exceed_buffer_limit(values):
    bracketed_df = _with_brackets(
        values, [Quantile("value")], ["shape"], max_buffered=5
    )
    bracket_counts_df = (
        bracketed_df.filter("value > _low_0 AND value < _high_0")
        .groupBy("shape")
        .count()
    )
    assert all(n_values <= 5 for _, n_values in bracket_counts_df.collect())
    unbracketed_shapes = {
        row.shape for row in bracketed_df.filter("_low_0 IS NULL").collect()
    }
    assert unbracketed_shapes == {"single", "all null"}


@pytest.mark.parametrize("condition", ["false", "shape = 'all null'"])
def test_empty_or_all_null_input_returns_null(values, condition):
    result = aggregate_quantiles(
        values.filter(condition), QUANTILES, max_buffered=5
    ).first()
    assert list(result) == [None] * len(PROBABILITIES)


def test_additional_aggregates_include_all_rows(spark):
    df = spark.range(1, 101)
    result_df = aggregate_quantiles(
        df, {"m": Quantile("id")}, also=[F.sum("id")], max_buffered=3
    )
    assert tuple(result_df.first()) == (50.5, 5050)


def test_approx_quantiles_stay_within_rank_error(spark, monkeypatch):
    df = spark.range(200_000, numPartitions=40).selectExpr(
        "pmod(id * 7919, 200000) AS value"
    )
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    estimates = table_quantiles(df, list(QUANTILES.values()), rank_error=0.001)
    assert estimates == pytest.approx(
        [p * 200_000 for p in PROBABILITIES.values()], abs=200
    )


@pytest.mark.parametrize(
    ("n_values", "n_gaps"), [(1, 0), (2, 1), (4, 3), (5, 2), (6, 5), (3, 40)]
)
def test_quartiles_after_median_imputation(spark, n_values, n_gaps):
    values = DISTRIBUTIONS["long tail"][:n_values].tolist()
    df = create_small_dataframe(
        spark, zip([*values, *[None] * n_gaps]), {"value": "double"}
    )
    imputed_values = [*values, *[np.median(values)] * n_gaps]
    expected = np.quantile(imputed_values, [0.5, 0.25, 0.75])
    assert median_filled_quantiles(df, "value", [0.25, 0.75]) == pytest.approx(expected)


def test_bracket_narrowing_finds_value_at_rank(spark):
    df = create_small_dataframe(
        spark, zip(DISTRIBUTIONS["both signs"]), {"value": "double"}
    )
    result_df = aggregate_quantiles(
        df, {"found": Quantile("value", rank=777)}, max_buffered=10
    )
    assert result_df.first().found == np.sort(DISTRIBUTIONS["both signs"])[777]
