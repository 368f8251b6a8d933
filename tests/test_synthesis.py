"""Tests that random draws follow their distributions and data corruption matches its config."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc

from spendgrid.functions.draws import KeyedRandom
from spendgrid.operators.synthesis import CorruptionConfig, corrupt_items
from spendgrid.plans import synthesis
from spendgrid.schema import SPEND
from spendgrid.sources.tables import read_table
from tests.support import assert_same_rows, column, items


@pytest.mark.parametrize(
    ("draw", "mean", "variance"),
    [
        (lambda rng: rng.uniform("t"), 1 / 2, 1 / 12),
        (lambda rng: rng.normal("t"), 0, 1),
    ],
)
def test_random_draws_have_expected_mean_and_variance(spark, draw, mean, variance):
    n = 200_000
    samples_df = spark.range(n).select(draw(KeyedRandom("id")).alias("x"))
    sample_mean, sample_variance = samples_df.agg(avg("x"), F.variance("x")).first()
    assert sample_mean == pytest.approx(mean, abs=4 * math.sqrt(variance / n))
    assert sample_variance == pytest.approx(variance, rel=0.03)


def test_corruption_applies_only_configured_changes(spark, sample_tables):
    extract = synthesis.make_dirty_extract(spark, sample_tables).toArrow().to_pandas()
    portfolio = read_table(spark, sample_tables, "item_master").toArrow().to_pandas()
    original = portfolio.set_index("item_id").loc[extract.item_id].reset_index()

    is_outlier = extract[SPEND] != original[SPEND]
    assert is_outlier.sum() == 8
    assert extract[SPEND][is_outlier].equals(original[SPEND][is_outlier] * 100)
    unchanged_columns = original.columns.difference(
        [
            SPEND,
            *CorruptionConfig().missing_shares,
            *CorruptionConfig().misspelt_columns,
        ]
    )
    assert extract[unchanged_columns].equals(original[unchanged_columns])
    assert len(extract.drop(columns=["row_id", SPEND]).drop_duplicates()) == len(
        portfolio
    )

    category = original.category
    variants = (category.str.upper(), category.str.lower(), " " + category + " ")
    variant_rates = [(extract.category == variant).mean() for variant in variants]
    assert variant_rates == pytest.approx([0.15, 0.15, 0.05], abs=0.02)
    assert abs(extract.row_id.corr(extract.item_id.rank())) < 0.06


def test_corruption_does_not_depend_on_row_order(spark, awkward_tables):
    portfolio_df = read_table(spark, awkward_tables, "item_master")
    reordered_df = portfolio_df.repartition(5).sortWithinPartitions(desc("item_id"))
    assert_same_rows(
        corrupt_items(reordered_df).toArrow(), corrupt_items(portfolio_df).toArrow()
    )


def test_corruption_duplicates_and_inflates_every_row_of_small_table(spark):
    extract_df = corrupt_items(items(spark, annual_spend_usd=[1.0, 1.0]).drop("row_id"))
    assert column(extract_df, SPEND) == [100.0] * 4
