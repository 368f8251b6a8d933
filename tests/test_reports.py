"""Tests for reports, using tables small enough to verify by hand."""

import math
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from spendgrid.functions.quadrants import DRIVERS
from spendgrid.operators import sensitivity
from spendgrid.operators.cleaning import clean_items
from spendgrid.operators.features import lead_time_bucket
from spendgrid.operators.segmentation import (
    Segmentation,
    chart_quadrant,
    with_chart_coordinates,
)
from spendgrid.plans import portfolio, profiling, segmentation, updates
from spendgrid.schema import SPEND
from spendgrid.sources.tables import read_table
from tests.support import evaluate_column_function, make_item_records, write_tables

# Only lead time and spend vary, which puts one item in each quadrant: Non-Critical, Leverage,
# Bottleneck and Strategic. On the chart, risk is 57.5 or 67.5 and impact is 51.25 or 73.75.
QUADRANT_ITEMS = make_item_records(
    avg_lead_time_days=[10.0, 10.0, 30.0, 30.0],
    annual_spend_usd=[100.0, 300.0, 100.0, 300.0],
    supplier_name=["Acme", "acme ", "Zed", None],
    quadrant=["Non-Critical", None, "Bottleneck", "Bottleneck"],
)

# (model_name, item_id, target, prediction), in the order logged.
PREDICTION_LOG = [
    ("tuned", "ITM-0", 2, 0),
    ("tuned", "ITM-0", 2, 2),
    ("tuned", "ITM-1", 1, 2),
    ("tuned", "ITM-2", 0, 0),
    ("tuned", "ITM-3", 3, 3),
    ("tuned", "gone", 1, 1),
    ("baseline", "ITM-0", 2, 2),
    ("baseline", "ITM-1", 1, 0),
    ("baseline", "ITM-2", 0, 1),
    ("baseline", "ITM-3", 3, 3),
    ("baseline", "ITM-3", 3, -1),
]


@pytest.fixture(scope="module")
def corners(tmp_path_factory):
    columns = ("prediction_id", "model_name", "item_id", "target", "prediction")
    predictions = [
        dict(zip(columns, (i, *entry), strict=True))
        for i, entry in enumerate(PREDICTION_LOG)
    ]
    folder = tmp_path_factory.mktemp("corners")
    return write_tables(
        folder,
        item_master=QUADRANT_ITEMS,
        raw_extract=QUADRANT_ITEMS,
        holdout_predictions=predictions,
    )


def write_master_and_updates(folder, **columns):
    return write_tables(
        folder, item_master=QUADRANT_ITEMS, item_updates=make_item_records(**columns)
    )


def test_drift_deduplicates_updates_and_groups_by_week(spark, tmp_path):
    sunday = datetime(2026, 1, 11, 23)
    monday = datetime(2026, 1, 12)
    source = write_master_and_updates(
        tmp_path,
        update_id=[1, 1, 2, 3, 4, 5],
        extracted_at=[sunday] * 5 + [monday],
        avg_lead_time_days=[20.0, 20.0, 30.0, 70.0, math.nan, None],
    )
    drift_df = profiling.measure_drift(spark, source).filter(
        "column_name = 'avg_lead_time_days'"
    )
    assert sorted(drift_df.drop("column_name").collect()) == [
        (date(2026, 1, 5), 3, 1, 40, 30, pytest.approx(20 / math.sqrt(400 / 3))),
        (date(2026, 1, 12), 0, 1, None, None, None),
    ]


def test_stored_computed_and_chart_quadrants_can_differ(spark, corners):
    assert sorted(portfolio.segmentation_agreement(spark, corners).collect()) == [
        ("Bottleneck", "Bottleneck", "Strategic", 1, 100),
        ("Bottleneck", "Strategic", "Strategic", 1, 300),
        ("Non-Critical", "Non-Critical", "Strategic", 1, 100),
        ("Unlabelled", "Leverage", "Strategic", 1, 300),
    ]


def test_supplier_exposure_normalizes_names_and_imputes_nulls_with_mode(spark, corners):
    assert sorted(portfolio.supplier_exposure(spark, corners).collect()) == [
        ("Acme", 3, 0, 1, 1, 1, 0, 700, 300, 300),
        ("Zed", 1, 1, 0, 0, 0, 0, 100, 100, 100),
    ]


def test_new_item_shifts_median_and_reclassifies_unchanged_items(spark, tmp_path):
    source = write_master_and_updates(
        tmp_path,
        update_id=[1],
        item_id=["new"],
        avg_lead_time_days=[50],
        annual_spend_usd=[200],
    )
    assert sorted(portfolio.quadrant_migration(spark, source).collect()) == [
        ("Bottleneck", "Non-Critical", 1, 1, 100),
        ("Leverage", "Leverage", 1, 1, 300),
        ("New", "Bottleneck", 1, 0, 200),
        ("Non-Critical", "Non-Critical", 1, 1, 100),
        ("Strategic", "Leverage", 1, 1, 300),
    ]


def test_items_at_median_are_borderline(spark, tmp_path):
    records = make_item_records(
        avg_lead_time_days=[1.0, 2.0, 3.0], annual_spend_usd=[1.0, 3.0, 2.0]
    )
    borderline_df = segmentation.borderline_items(
        spark, write_tables(tmp_path, item_master=records)
    )
    assert sorted(borderline_df.collect()) == [
        ("ITM-1", 0, pytest.approx(0.45), "Leverage", True, False, "Strategic"),
        ("ITM-2", pytest.approx(0.2), 0, "Bottleneck", False, True, "Strategic"),
    ]


def test_item_starting_at_pareto_threshold_gets_lower_class(spark, tmp_path):
    records = make_item_records(annual_spend_usd=[0.1, 0.8, -5.0, 0.1])
    pareto_df = portfolio.spend_pareto_classes(
        spark, write_tables(tmp_path, item_master=records)
    )
    result = pareto_df.select("position", "item_id", "cumulative_share", "spend_class")
    assert sorted(result.collect()) == [
        (1, "ITM-1", 0.8, "A"),
        (2, "ITM-0", 0.9, "B"),
        (3, "ITM-3", 1.0, "B"),
        (4, "ITM-2", 1.0, "C"),
    ]


def test_version_history_supports_point_in_time_reads(spark, tmp_path):
    timestamps = [datetime(2026, 1, day) for day in (1, 2, 2, 3, 4)]
    source = write_master_and_updates(
        tmp_path / "in",
        update_id=[1, 2, 3, 4, 5],
        item_id=["ITM-0"] * 5,
        changed_at=timestamps,
        avg_lead_time_days=[10.0, 99.0, 20.0, 20.0, 10.0],
    )
    history_df = updates.item_version_history(spark, source, str(tmp_path)).filter(
        "item_id = 'ITM-0'"
    )
    assert sorted(row[-4:] for row in history_df.collect()) == [
        (1, None, None, timestamps[1]),
        (2, 3, timestamps[1], timestamps[4]),
        (3, 5, timestamps[4], None),
    ]
    snapshot_df = updates.portfolio_as_of(spark, str(tmp_path), timestamps[1])
    assert [row.avg_lead_time_days for row in sorted(snapshot_df.collect())] == [
        20,
        10,
        30,
        30,
    ]


def test_batched_sensitivity_scenarios_match_individual_runs(spark, small_tables):
    raw_df = read_table(spark, small_tables, "raw_extract")

    def run_scenario(fence_width=3.0, edges=(15, 35), **weights):
        drivers = [
            d._replace(weight=weights.get(d.short_name, d.weight)) for d in DRIVERS
        ]
        cleaned = clean_items(raw_df, fence_width=fence_width)
        segmented_df = Segmentation.fit(cleaned.items(), drivers=drivers).apply(
            cleaned.items()
        )
        chart_df = with_chart_coordinates(segmented_df, drivers=drivers).orderBy(
            "row_id"
        )
        labels = chart_df.select(
            lead_time_bucket(edges), "quadrant", chart_quadrant()
        ).collect()
        return cleaned.report().filter("metric = 'capped'").first().value, labels

    _, baseline = run_scenario()
    rows = portfolio.settings_sensitivity(spark, small_tables).collect()
    actual = {row[:2]: row[2:] for row in rows}
    double_spend_weights = {
        "spend": 0.9 / 1.45,
        "category_share": 0.3 / 1.45,
        "switching_cost": 0.25 / 1.45,
    }
    assert len(actual) == 20
    for scenario, (n_capped, labels) in {
        ("fence_width", "half"): run_scenario(fence_width=1.5),
        ("lead_time_edges", "double"): run_scenario(edges=(30, 70)),
        (SPEND, "double"): run_scenario(**double_spend_weights),
    }.items():
        reclassified_counts = [
            sum(a[i] != b[i] for a, b in zip(baseline, labels, strict=True))
            for i in range(3)
        ]
        assert any(reclassified_counts)
        assert actual[scenario] == (n_capped, *reclassified_counts)


@pytest.mark.parametrize("inverted", [False, True])
def test_spend_is_ranked_once_for_all_fence_widths(spark, tmp_path, inverted):
    spends = [float(i) for i in range(32)] + [
        35.0,
        35.0,
        40.0,
        45.0,
        50.0,
        60.0,
        70.0,
        900.0,
    ]
    costs = [10 - i % 7 for i in range(32)] + [5, 3, 5, 2, 4, 1, 2, 1]
    records = make_item_records(annual_spend_usd=spends, switching_cost_score=costs)
    source = write_tables(tmp_path, raw_extract=records)
    impact_drivers = [
        DRIVERS[i]._replace(weight=0.5, inverted=inverted) for i in (5, 7)
    ]
    drivers = [DRIVERS[1], *impact_drivers]

    def compute_chart_quadrants(fence_width):
        cleaned = clean_items(
            read_table(spark, source, "raw_extract"), fence_width=fence_width
        )
        chart_df = with_chart_coordinates(cleaned.items(), drivers=drivers)
        return chart_df.orderBy("row_id").select(chart_quadrant()).collect()

    with patch.object(
        sensitivity, "with_driver_ranks", wraps=sensitivity.with_driver_ranks
    ) as spy:
        result = portfolio.settings_sensitivity(
            spark, source, fence_width=0.5, drivers=drivers
        )
    assert [len(call.kwargs["drivers"]) for call in spy.call_args_list] == [3]
    actual = (
        result.filter("setting = 'fence_width'")
        .select("change", "n_chart_moved")
        .collect()
    )
    baseline = compute_chart_quadrants(0.5)
    reclassified_counts = {
        change: sum(
            a != b
            for a, b in zip(baseline, compute_chart_quadrants(width), strict=True)
        )
        for change, width in {"half": 0.25, "double": 1.0}.items()
    }
    assert dict(actual) == reclassified_counts and any(reclassified_counts.values())


def test_chart_quadrant_threshold_matches_rounding_boundary(spark):
    boundary = 50.0000000005
    coordinates = [
        50.0,
        math.nextafter(boundary, 0),
        boundary,
        math.nextafter(boundary, 99),
        51.0,
        None,
    ]
    is_high = evaluate_column_function(
        spark, lambda x: chart_quadrant([x, x]) == "Strategic", coordinates, "double"
    )
    assert is_high == evaluate_column_function(
        spark, lambda x: F.round(x, 9) > 50, coordinates, "double"
    )
