"""Test random forests, pruning, and the training, tuning, persistence and scoring jobs."""

import csv
import math
from dataclasses import replace
from pathlib import Path
from random import Random
from statistics import fmean

import pytest

from spendgrid.functions.quadrants import DRIVER_COLUMNS
from spendgrid.operators.features import DERIVED_FEATURES
from spendgrid.plans import common_sql, training
from spendgrid.sources.tables import read_table
from spendgrid.streaming import portfolio_sql
from tests.support import (
    items,
    read_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def sides(spark, sample_tables):
    split_df = training.split_portfolio(spark, sample_tables, seed=42)
    return split_df.filter("split = 'train'"), split_df.filter("split = 'test'")


@pytest.fixture(scope="module")
def baseline(spark, sample_tables):
    return training.train_baseline_forest(spark, sample_tables).collect()


@pytest.fixture(scope="module")
def examples(spark, small_tables):
    return training.build_labelled_examples(
        read_table(spark, small_tables, "item_master")
    )


@pytest.fixture(scope="module")
def noisy_items(spark):
    """Build items labelled by spend and lead time, with 10% of the labels randomized."""
    rng = Random(1)
    quadrants = ["Non-Critical", "Leverage", "Bottleneck", "Strategic"]
    features = [(rng.uniform(1, 100), float(rng.randint(1, 60))) for _ in range(400)]
    labels = [quadrants[(spend > 50) + 2 * (days > 30)] for spend, days in features]
    labels[::10] = rng.choices(quadrants, k=40)
    spends, days = zip(*features, strict=True)
    days = [None if i % 50 == 0 else value for i, value in enumerate(days)]
    return items(
        spark, annual_spend_usd=spends, avg_lead_time_days=days, quadrant=labels
    )


def compute_accuracy(rows):
    return fmean(row.predicted_quadrant == row.quadrant for row in rows)


def read_csv_rows(directory):
    (path,) = Path(directory).glob("*.csv")
    return list(csv.DictReader(path.read_text(encoding="utf-8").splitlines()))


def test_param_grid_falls_back_to_default_when_not_configured(spark, sample_tables):
    assert training.read_param_grid(spark, {}) == training.read_param_grid(
        spark, sample_tables
    )
    with pytest.raises(FileNotFoundError):
        training.read_param_grid(
            spark, {"grid_candidates": f"{sample_tables}/misspelt.parquet"}
        )


def test_top_feature_importances(spark, sample_tables):
    rows = sorted(training.top_feature_importances(spark, sample_tables).collect())
    importances = [row.importance for row in rows]
    assert [row.position for row in rows] == list(range(1, 16))
    assert importances == sorted(importances, reverse=True)
    assert 0.7 < sum(importances) < 1
    assert rows[0].feature in (*DRIVER_COLUMNS, *DERIVED_FEATURES)


def test_reloaded_model_predictions_match_original(spark, awkward_tables):
    rows = training.model_save_reload(spark, awkward_tables).collect()
    assert len(rows) == len(read_rows(spark, awkward_tables, "item_master"))
    assert all(row.same and row.predicted_before == row.predicted_after for row in rows)


def test_reloaded_model_meets_accuracy_threshold(spark, sample_tables):
    rows = (
        training.model_save_reload(spark, sample_tables)
        .filter("quadrant IS NOT NULL")
        .collect()
    )
    assert fmean(row.predicted_after == row.quadrant for row in rows) >= 0.8


def test_new_item_predictions_mostly_match_matrix_segmentation(spark, sample_tables):
    rows = training.score_new_items(spark, sample_tables).collect()
    latest_updates_sql = common_sql.deduplicate_sql(
        common_sql.UPDATES, "changed_at DESC NULLS LAST, update_id DESC"
    )
    expected = run_sql(
        f"""SELECT update_id, quadrant FROM ({portfolio_sql.SEGMENTED_UPDATES})
        SEMI JOIN {latest_updates_sql} USING (update_id)
        WHERE item_id NOT IN (SELECT item_id FROM item_master)""",
        sample_tables,
    ).to_pydict()
    expected_quadrants = dict(zip(*expected.values(), strict=True))
    assert sorted(row.update_id for row in rows) == sorted(expected_quadrants)
    assert (
        fmean(
            row.predicted_quadrant == expected_quadrants[row.update_id] for row in rows
        )
        > 0.85
    )
