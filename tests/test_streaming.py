"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

import random
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import csv
from spendgrid.schema import SchemaError
from spendgrid.sources.tables import read_table
from spendgrid.streaming import (
    ingestion,
    monitoring,
    monitoring_sql,
)
from tests.awkward_tables import HEADER
from tests.support import (
    assert_matches_sql,
)


class LandingZone:
    """A landing directory that receives a shuffled table file by file, as both Parquet and CSV."""

    def __init__(self, tables_dir, name, folder, kind="parquet"):
        table = pq.read_table(f"{tables_dir}/{name}.parquet")
        self.rows = table.take(random.Random(1).sample(range(len(table)), len(table)))
        self.folder = Path(folder)
        self.feeds = {
            "parquet": self.folder / f"{name}.parquet",
            "csv": self.folder / "inbox",
        }
        for feed_dir in self.feeds.values():
            feed_dir.mkdir(parents=True)
        (self.folder / "item_master.parquet").symlink_to(
            f"{tables_dir}/item_master.parquet"
        )
        self.source = {
            "item_master": f"{tables_dir}/item_master.parquet",
            name: str(self.feeds[kind]),
        }

    def deliver(self, *chunk_ids):
        for chunk_id in chunk_ids:
            rows = self.rows.take(list(range(chunk_id, len(self.rows), 4)))
            pq.write_table(rows, self.feeds["parquet"] / f"delivery-{chunk_id}.parquet")
            csv.write_csv(rows, self.feeds["csv"] / f"delivery-{chunk_id}.csv")
        return self.source

    def assert_current(self, result, sql):
        """Assert that ``result`` matches ``sql`` run over the data delivered so far.

        CSV cannot distinguish some strings from null, so CSV feeds are compared as parsed.
        """
        tables_dir = self.folder
        for name in [
            name for name, path in self.source.items() if path == str(self.feeds["csv"])
        ]:
            tables_dir = Path(tempfile.mkdtemp(dir=self.folder))
            (tables_dir / "item_master.parquet").symlink_to(self.source["item_master"])
            parsed_table = read_table(result.sparkSession, self.source, name).toArrow()
            assert len(parsed_table) == len(pq.read_table(self.feeds["parquet"]))
            pq.write_table(parsed_table, tables_dir / f"{name}.parquet")
        assert_matches_sql(result, sql, tables_dir)


def delete_last_commit(output_dir):
    """Simulate a failure after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = Path(output_dir) / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_stream_handles_initially_empty_feed(spark, awkward_tables, tmp_path, kind):
    landing = LandingZone(awkward_tables, "holdout_predictions", tmp_path / "in", kind)
    output_dir = str(tmp_path / "out")
    assert monitoring.stream_model_metrics(
        spark, landing.deliver(), output_dir
    ).isEmpty()
    metrics_df = monitoring.stream_model_metrics(
        spark, landing.deliver(0, 1, 2, 3), output_dir, 4
    )
    assert_matches_sql(metrics_df, monitoring_sql.DAILY_MODEL_METRICS, awkward_tables)


def test_csv_feed_without_row_id_raises_schema_error(spark, tmp_path):
    (tmp_path / "extract.csv").write_text(f"{HEADER}\n")
    with pytest.raises(SchemaError, match="the feed in .* lacks the column.* row_id"):
        ingestion.stream_first_seen_items(spark, {"raw_extract": str(tmp_path)})


def test_csv_files_are_ingested_in_arrival_order(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    # The truncated line is synthetic test data.
    source = {"extract_lines": str(landing_dir)}
    csv_body = f"ITM-1,x,x,x,x,x{',1' * 9},Leverage\nITM-2,cut\n"
    for name in ("b.csv", "a.csv"):
        (landing_dir / name).write_text(f"{HEADER}\n{csv_body}")
        ingestion.stream_ingest_csv(spark, source, output_dir)
    delete_last_commit(output_dir)
    (landing_dir / "c.csv").write_text(csv_body)
    lines_df = ingestion.stream_ingest_csv(spark, source, output_dir)
    assert sorted(
        lines_df.select("line_id", "file_name", "status", "item_id").collect()
    ) == [
        (2, "b.csv", "accepted", "ITM-1"),
        (3, "b.csv", "bad_shape", None),
        (5, "a.csv", "accepted", "ITM-1"),
        (6, "a.csv", "bad_shape", None),
        (7, "c.csv", "accepted", "ITM-1"),
        (8, "c.csv", "bad_shape", None),
    ]
