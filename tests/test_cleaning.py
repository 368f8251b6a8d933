"""Test cleaning rules on small, hand-checkable inputs and verify the cleaning jobs' output."""

import pytest

from spendgrid.operators.cleaning import clean_items
from spendgrid.operators.duplicates import keep_first, keep_first_counted, keep_last
from spendgrid.operators.group_cleaning import fit_spend_fences_iteratively
from spendgrid.plans import profiling
from spendgrid.schema import SPEND, SchemaError
from tests.support import column, items, get_physical_plan, read_rows, write_tables


def clean_column_values(spark, name, values):
    return column(clean_items(items(spark, **{name: values})).items(), name)


def test_deduplication_selects_rows_by_order_column(spark):
    df = items(spark, row_id=[2, 1, 4, 3], item_id=["A", "A", None, None])
    assert column(keep_first(df, ["item_id"], ["row_id"]), "row_id") == [1, 3]
    assert column(keep_last(df, ["item_id"], ["row_id"]), "row_id") == [2, 4]
    assert column(keep_first_counted(df, ["item_id"], ["row_id"]), "n_copies") == [2, 2]


@pytest.mark.parametrize(
    ("keep", "step"), [(keep_first, "Partial"), (keep_first_counted, "partial_")]
)
def test_duplicates_are_combined_before_shuffle(spark, keep, step):
    plan = get_physical_plan(keep(items(spark, row_id=[1, 2]), ["item_id"], ["row_id"]))
    assert step in plan[plan.index("Exchange") :]


def test_median_is_interpolated(spark):
    assert (
        clean_column_values(spark, "avg_lead_time_days", [1.0, 2.0, 3.0, 10.0, None])[
            -1
        ]
        == 2.5
    )


def test_imputed_count_is_truncated_toward_zero(spark):
    assert clean_column_values(spark, "num_qualified_suppliers", [-2, -3, None]) == [
        -2,
        -3,
        -2,
    ]


def test_mode_ties_resolve_to_smallest_value(spark):
    assert clean_column_values(
        spark, "region", ["b", "B ", "a", "A", "é", "É", None, "nan"]
    )[-2:] == ["A", "A"]


def test_spend_is_capped_at_upper_fence_only(spark):
    assert clean_column_values(spark, SPEND, [-900.0, 2.0, 3.0, 4.0, 100.0]) == [
        -900,
        2,
        3,
        4,
        10,
    ]


def test_outlier_fence_is_computed_after_imputation(spark):
    assert clean_column_values(spark, SPEND, [1.0, 3.0, 9.0, None, None]) == [
        1,
        3,
        3,
        3,
        3,
    ]


def test_reports_nulls_that_cannot_be_imputed(spark):
    nulls = [None, None]
    df = items(
        spark, region=nulls, annual_spend_usd=nulls, single_source_flag=[1, None]
    )
    cleaned = clean_items(df)
    report = {
        (row.metric, row.column_name): row.value for row in cleaned.report().collect()
    }
    assert report["remaining_nulls", "*"] == 5
    assert report["fence", SPEND] is None
    assert ("missing", "category") not in report


def test_extreme_outlier_does_not_mask_smaller_outlier(spark):
    df = items(spark, annual_spend_usd=[1.0, 2.0, 3.0, 4.0, 50.0, 10_000.0])
    fences_df = fit_spend_fences_iteratively(df, "category")
    assert fences_df.collect() == [("Packaging", 6, 2, 3, 147.25, 7.75)]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (profiling.validate_item_rows, ["valid_rows", "quarantined_rows"]),
    ],
)
def test_every_row_is_written_to_exactly_one_table(
    spark, awkward_tables, tmp_path, job, tables
):
    job(spark, awkward_tables, str(tmp_path))
    written_ids = [
        row.row_id for name in tables for row in read_rows(spark, tmp_path, name)
    ]
    raw_ids = [row.row_id for row in read_rows(spark, awkward_tables, "raw_extract")]
    assert sorted(written_ids) == sorted(raw_ids)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.drop("region"), "lacks the column.*region"),
        (
            lambda df: df.withColumn(SPEND, df.region),
            f"{SPEND} is string, expected double",
        ),
    ],
)
def test_schema_mismatch_raises_descriptive_error(spark, tmp_path, damage, complaint):
    damage(items(spark, row_id=[1])).write.parquet(
        str(tmp_path / "raw_extract.parquet")
    )
    with pytest.raises(SchemaError, match=complaint):
        profiling.validate_item_rows(spark, str(tmp_path))
