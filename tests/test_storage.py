"""Tests for scratch storage and incremental tables."""

import hashlib
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from spendgrid.plans import updates, updates_sql
from spendgrid.runtime.scratch import (
    new_scratch_path,
    scratch_scope,
    stage,
    stage_summary,
)
from spendgrid.runtime.session import create_small_dataframe
from spendgrid.sources import incremental
from spendgrid.sources.incremental import (
    BUCKET_SETTING,
    CompactingLog,
    BatchLog,
    KeyedTable,
)
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    read_rows,
    setting,
    stop_at,
    write_tables,
)

TYPES = {"key": "string", "value": "int"}


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, TYPES)


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_tables_are_staged_in_checkpoint_dir_and_deleted_on_scope_exit(spark):
    outer_df = stage(spark.range(3), "outer")
    with scratch_scope(spark):
        inner_file = get_first_input_file(stage(spark.range(3), "inner"))
        assert inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "table")


def test_summary_exceeding_max_rows_is_fully_written_to_disk(spark):
    small_df, large_df = (
        stage_summary(spark.range(n), "summary", max_rows=5) for n in (5, 50)
    )
    assert (small_df.count(), small_df.inputFiles()) == (5, [])
    assert large_df.count() == 50
    assert get_first_input_file(large_df).exists()


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), TYPES)
    assert log.read().collect() == []
    for batch_id in (9, 10, 10):
        log.append(batch_id, make_key_value_df(spark, ("a", batch_id)))
    assert sorted(log.read().collect()) == [("a", 9, 9), ("a", 10, 10)]
    assert log.latest().collect() == [("a", 10)]
    assert log.latest(before=10).collect() == [("a", 9)]


@pytest.fixture
def merged_in_pairs(monkeypatch):
    monkeypatch.setattr(incremental, "FOLDERS_PER_MERGE", 2)


def append_numbers(table, *batch_ids):
    for batch_id in batch_ids:
        table.append(batch_id, make_key_value_df(table.spark, ("a", batch_id)))
    return sorted(row.value for row in table.read().collect())


def test_small_batches_are_compacted_and_replays_are_idempotent(
    spark, tmp_path, merged_in_pairs
):
    assert append_numbers(CompactingLog(spark, str(tmp_path), TYPES), 0) == [0]
    table = CompactingLog(spark, str(tmp_path), TYPES)
    assert append_numbers(table, 0, 1, 1, 2) == [0, 1, 2]
    pre_compaction_df = table.read()
    assert append_numbers(table, 3) == [0, 1, 2, 3]
    assert (len(table.read().inputFiles()), pre_compaction_df.count()) == (1, 3)

    assert append_numbers(table, 1, 3, 4) == [0, 1, 2, 3, 4]
    assert len(table.read().inputFiles()) == 2
    assert table.superseded() == [f"{tmp_path}/batch=0"]


def test_uncommitted_compaction_is_ignored_and_retried(
    spark, tmp_path, merged_in_pairs
):
    table = CompactingLog(spark, str(tmp_path), TYPES)
    compaction_failure = stop_at(
        incremental, "mark_finished", lambda _, folder: "/span=" in folder
    )
    with compaction_failure, pytest.raises(SimulatedJobFailure):
        append_numbers(table, 0, 1)
    assert (append_numbers(table), table.superseded()) == ([0, 1], [])
    assert (append_numbers(table, 1), len(table.superseded())) == ([0, 1], 2)


def test_large_batches_are_not_compacted(spark, tmp_path, merged_in_pairs):
    table = CompactingLog(spark, str(tmp_path), TYPES)
    assert append_numbers(table) == []
    with setting(spark, BUCKET_SETTING, "100"):
        assert (append_numbers(table, 0, 1), table.superseded()) == ([0, 1], [])


@pytest.mark.parametrize("max_pending", [2, 50])
def test_keyed_table_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, max_pending
):
    table, expected = KeyedTable(spark, str(tmp_path), "key", TYPES, max_pending), {
        "a": 1,
        None: 2,
    }
    table.initialize(make_key_value_df(spark, *expected.items()))
    for changes in (
        {"b": 3, None: 4},
        {"a": -1},
        {"a": 5, "b": -1},
        {},
        {None: -1, "c": 6},
    ):
        table.upsert(
            make_key_value_df(spark, *changes.items()), remove_if=col("value") < 0
        )
        table.initialize(make_key_value_df(spark, ("ignored", 0)))
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        rows = table.read().collect()
        assert (dict(rows), len(rows)) == (expected, len(expected))


def test_single_key_lookup_and_upsert_touch_one_file_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", TYPES, max_pending=1)
    key = hashlib.md5(b"7").hexdigest()
    with setting(spark, BUCKET_SETTING, "50000"):
        table.upsert(
            spark.range(20_000).selectExpr("md5(string(id)) AS key", "int(id) AS value")
        )
        files_before = set(table.read().inputFiles())
        table.upsert(make_key_value_df(spark, (key, -7)))
    matched_df = table.look_up(make_key_value_df(spark, (key, 0)))
    assert matched_df.collect() == [(key, -7)]
    assert len(files_before) > 10
    assert (
        len(matched_df.inputFiles())
        == len(files_before - set(table.read().inputFiles()))
        == 1
    )
    assert table.read().count() == 20_000


def test_keyed_table_only_deletes_superseded_folders_written_by_same_instance(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), "key", TYPES).initialize(
        make_key_value_df(spark, ("a", 0))
    )
    table = KeyedTable(spark, str(tmp_path), "key", TYPES, max_pending=1)
    for value in range(1, 5):
        previous_df = table.read()
        table.upsert(make_key_value_df(spark, ("a", value)))
        assert previous_df.collect() == [("a", value - 1)]
    superseded_paths = [
        Path(path).relative_to(tmp_path).as_posix() for path in table.superseded()
    ]
    assert superseded_paths == [
        "snapshots/batch=0",
        "snapshots/batch=3",
        "changes/batch=3",
    ]
    assert table.read().collect() == [("a", 4)]


def test_uncommitted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", TYPES)
    table.upsert(make_key_value_df(spark, ("a", 1)))
    with stop_at(incremental, "mark_finished"), pytest.raises(SimulatedJobFailure):
        table.upsert(make_key_value_df(spark, ("a", 2), ("b", 2)))
    assert table.read().collect() == [("a", 1)]
    table.upsert(make_key_value_df(spark, ("a", 3)))
    assert table.read().collect() == [("a", 3)]


def test_incremental_upserts_with_replay_match_single_merge(
    spark, awkward_tables, tmp_path
):
    update_records = [
        row.asDict() for row in read_rows(spark, awkward_tables, "item_updates")
    ]
    for i, batch in enumerate(
        [update_records[120:], update_records[:120], update_records[120:]]
    ):
        folder = write_tables(tmp_path / f"delivery{i}", item_updates=batch)
        source = {
            "item_master": f"{awkward_tables}/item_master.parquet",
            "item_updates": f"{folder}/item_updates.parquet",
        }
        merged_df = updates.upsert_item_master(spark, source, str(tmp_path / "store"))
    assert_matches_sql(merged_df, updates_sql.MERGED_PORTFOLIO, awkward_tables)
