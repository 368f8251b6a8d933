"""Test that approximate jobs stay within their documented error bounds of the exact results."""

import numpy as np
import pytest

from spendgrid.operators import sketches
from spendgrid.plans import common_sql, profiling, segmentation
from spendgrid.schema import MEASURES
from tests.support import run_sql


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def several_merges(monkeypatch):
    """Lower the merge fan-in so that a few tasks exercise both levels of sketch merging."""
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)


def read_reference_table(table, directory, sort_key):
    return run_sql(f"FROM {table} ORDER BY {sort_key}", directory).to_pandas()


def to_sorted_pandas(df, sort_key):
    return df.orderBy(sort_key).toArrow().to_pandas()


def assert_estimates_quantile(estimate, values, p):
    n = values.count()
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (p + 0.001) * n + 1
    assert (values > estimate).sum() <= (1 - p + 0.001) * n + 1


def test_approx_quartiles_per_category(spark, tables):
    reference_pdf = read_reference_table(
        common_sql.standardize_categoricals_sql(common_sql.RAW), tables, "row_id"
    )
    profile = profiling.approx_measure_quartiles(spark, tables).collect()
    assert (
        sum(row.n_values for row in profile)
        == reference_pdf[list(MEASURES)].count().sum()
    )
    for row in profile:
        values = reference_pdf[reference_pdf.category.isin([row.category])][
            row.column_name
        ]
        assert (row.n_values, row.min_value) == (values.count(), values.min())
        assert row.q1 <= row.q2 <= row.q3 <= row.max_value == values.max()
        for estimate, p in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_estimates_quantile(estimate, values, p)


def test_segmentation_uses_approx_median_thresholds(spark, tables):
    reference_pdf = read_reference_table(
        common_sql.segment_sql("item_master"), tables, "item_id"
    )
    result_pdf = to_sorted_pandas(
        segmentation.approx_segment_items(spark, tables), "item_id"
    )
    for axis, single_axis_quadrant in (("risk", "Bottleneck"), ("impact", "Leverage")):
        scores, (threshold,) = result_pdf[f"{axis}_score"], set(
            result_pdf[f"{axis}_cut"]
        )
        np.testing.assert_allclose(scores, reference_pdf[f"{axis}_score"], atol=1e-9)
        assert_estimates_quantile(threshold, scores, 0.5)
        assert result_pdf.quadrant.isin(["Strategic", single_axis_quadrant]).equals(
            scores > threshold
        )


def test_approx_chart_coordinates(spark, tables):
    reference_pdf = read_reference_table(
        common_sql.chart_coordinates_sql("item_master"), tables, "item_id"
    )
    result_pdf = to_sorted_pandas(
        segmentation.approx_matrix_coordinates(spark, tables), "item_id"
    )
    for proxy in ("risk_proxy", "impact_proxy"):
        np.testing.assert_allclose(
            result_pdf[proxy], reference_pdf[proxy], rtol=0, atol=0.5
        )
        assert result_pdf[proxy].between(0, 100).all()


def test_approx_distinct_counts(spark, tables):
    reference_pdf = read_reference_table(common_sql.RAW, tables, "row_id").drop(
        columns="row_id"
    )
    profile = profiling.approx_distinct_profile(spark, tables).collect()
    assert [row.column_name for row in profile] == list(reference_pdf.columns)
    for name, n_values, estimate in profile:
        assert estimate <= n_values == reference_pdf[name].count()
        assert estimate == pytest.approx(reference_pdf[name].nunique(), rel=0.03)


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(2_000_000).selectExpr(
        "id / 7 AS many", "'' AS one", "string(NULL) AS none"
    )
    counts = [
        row.approx_distinct for row in sketches.estimate_distinct_counts(df).collect()
    ]
    assert counts == pytest.approx([2_000_000, 1, 0], rel=0.03)


def test_approx_frequent_suppliers(spark, tables):
    names = read_reference_table(
        common_sql.standardize_categoricals_sql("raw_extract"), tables, "row_id"
    ).supplier_name
    counts, n = names.value_counts(), names.count()
    rows = profiling.approx_frequent_suppliers(spark, tables).collect()
    reported = {row.supplier_name for row in rows}
    required, allowed = (
        set(counts[counts >= share * n].index) for share in (0.005, 0.004)
    )
    assert required <= reported <= allowed
    for name, estimate, total_rows in rows:
        assert (estimate, total_rows) == (pytest.approx(counts[name], abs=0.001 * n), n)


def test_frequent_values_when_long_tail_exceeds_sketch_size(spark):
    value_expr = """CASE WHEN id % 1000 < 333 THEN 'third' WHEN id % 1000 < 338 THEN 'just enough'
        WHEN id % 1000 < 341 THEN 'too rare' ELSE string(id) END AS value"""
    df = spark.range(1_000_000, numPartitions=16).selectExpr(value_expr)
    result_df = sketches.estimate_frequent_values(df, "value", 0.005, 0.001)
    counts = {row.value: row.approx_rows for row in result_df.collect()}
    assert counts == pytest.approx({"third": 333_000, "just enough": 5_000}, abs=1_000)
