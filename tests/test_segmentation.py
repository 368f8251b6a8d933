"""Tests for segmentation scores, quadrant thresholds and noisy labels."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr

from spendgrid.functions.draws import KeyedRandom
from spendgrid.functions.quadrants import Driver
from spendgrid.operators.segmentation import (
    Scale,
    Segmentation,
    with_noisy_labels,
    segment_items,
    segment_items_by_group,
)
from spendgrid.plans import segmentation, segmentation_sql
from spendgrid.runtime.files import Folder
from spendgrid.schema import SPEND
from spendgrid.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    items,
    get_physical_plan,
    read_rows,
    without_broadcasts,
)


@pytest.mark.parametrize(
    ("spends", "expected"),
    [
        ([1.0, 2.0, None, 3.0], [-1, 0, None, 1]),
        ([123456.789] * 7, [0] * 7),
        ([5.0, None], [None, None]),
    ],
)
def test_zscores(spark, spends, expected):
    df = items(spark, annual_spend_usd=spends)
    scaled_df = df.withColumn("z", expr(Scale.fit(df).zscore(SPEND)))
    assert column(scaled_df, "z") == pytest.approx(expected)


def test_assigns_all_four_quadrant_labels(spark):
    df = items(
        spark,
        num_qualified_suppliers=[1, 1, 9, 9],
        annual_spend_usd=[9.0, 1.0, 9.0, 1.0],
    )
    quadrants = column(segment_items(df), "quadrant")
    assert quadrants == ["Strategic", "Bottleneck", "Leverage", "Non-Critical"]


def test_save_and_load_preserve_custom_drivers(spark, tmp_path):
    drivers = [
        Driver("quality_defect_rate_pct", "defects", "risk", 1.0),
        Driver(SPEND, "spend", "impact", 1.0, inverted=True),
    ]
    df = items(spark, quality_defect_rate_pct=[9.0, 1.0], annual_spend_usd=[9.0, 1.0])
    folder = Folder(spark, str(tmp_path))
    Segmentation.fit(df, drivers=drivers).save(folder)
    assert column(Segmentation.load(folder).apply(df), "quadrant") == [
        "Bottleneck",
        "Leverage",
    ]


def test_score_equal_to_median_is_classified_as_low(spark):
    segmented_df = segment_items(items(spark, annual_spend_usd=[1.0, 2.0, 2.0, 3.0]))
    assert column(segmented_df, "quadrant") == ["Non-Critical"] * 3 + ["Leverage"]


def test_null_driver_value_yields_null_quadrant(spark):
    segmented_df = segment_items(items(spark, single_source_flag=[0, 1, None]))
    assert column(segmented_df, "quadrant") == ["Non-Critical", "Bottleneck", None]


def test_single_item_category_yields_null_quadrant(spark):
    df = items(spark, category=["a", "a", "b"], annual_spend_usd=[1.0, 2.0, 3.0])
    segmented_df = segment_items_by_group(df, "category")
    assert column(segmented_df, "quadrant") == ["Non-Critical", "Leverage", None]


def test_segment_within_category_works_without_broadcast_joins(spark, awkward_tables):
    with without_broadcasts(spark):
        segmented_df = segmentation.segment_within_category(spark, awkward_tables)
        assert_matches_sql(
            segmented_df, segmentation_sql.SEGMENTED_WITHIN_CATEGORY, awkward_tables
        )


def test_segmentation_avoids_shuffle_and_prunes_columns(spark, small_tables):
    plan = get_physical_plan(
        segment_items(read_table(spark, small_tables, "item_master")).select("quadrant")
    )
    assert "Exchange" not in plan
    assert "item_name" not in plan


def test_writes_quadrant_counts(spark, small_tables, tmp_path):
    segmented_df = segmentation.segment_items(spark, small_tables, str(tmp_path))
    counts = dict(read_rows(spark, tmp_path, "quadrant_counts"))
    assert counts == Counter(row.quadrant for row in segmented_df.collect())
    assert counts["Bottleneck"] == counts["Leverage"]


def test_label_noise_is_small_unbiased_and_independent(spark, sample_tables):
    labels = (
        segmentation.noisy_quadrant_labels(spark, sample_tables).toArrow().to_pandas()
    )
    risk_noise = labels.noisy_risk - labels.risk_score
    impact_noise = labels.noisy_impact - labels.impact_score
    tolerance = 0.1 / math.sqrt(len(labels))
    assert [risk_noise.mean(), impact_noise.mean()] == pytest.approx(
        [0, 0], abs=tolerance
    )
    assert [risk_noise.std(), impact_noise.std()] == pytest.approx(
        [0.02, 0.02], abs=tolerance
    )
    assert abs(risk_noise.corr(impact_noise)) < 5 / math.sqrt(len(labels))

    high_risk = labels.quadrant.isin(["Strategic", "Bottleneck"])
    high_impact = labels.quadrant.isin(["Strategic", "Leverage"])
    assert high_risk.equals(labels.noisy_risk > labels.noisy_risk.median())
    assert high_impact.equals(labels.noisy_impact > labels.noisy_impact.median())


def test_noisy_labels_do_not_depend_on_row_order(spark, awkward_tables):
    portfolio_df = read_table(spark, awkward_tables, "item_master")
    rng = KeyedRandom("item_id")
    reordered_df = portfolio_df.repartition(5).sortWithinPartitions(desc("item_id"))
    assert_same_rows(
        with_noisy_labels(reordered_df, rng).toArrow(),
        with_noisy_labels(portfolio_df, rng).toArrow(),
    )
