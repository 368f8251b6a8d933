"""Parquet tables that are updated incrementally with atomic commits.

Each write goes to its own folder and becomes visible only once it is marked finished, so an
interrupted run leaves the table unchanged. Only one job may write to a table at a time.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from spendgrid.operators.duplicates import keep_last
from spendgrid.operators.joins import join_null_safe
from spendgrid.runtime.files import (
    Folder,
    is_finished,
    resolve_hadoop_path,
    mark_finished,
    list_partition_numbers,
)
from spendgrid.runtime.session import create_small_dataframe
from spendgrid.runtime.sizing import estimate_size_bytes
from spendgrid.schema import to_ddl

BUCKET_SETTING = "spark.spendgrid.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 2**20

# Caps the size of a table's bucket metadata. Past this limit, buckets grow in size instead.
MAX_BUCKETS = 2**16

# Part of the on-disk format of a ``CompactingLog``: compacted batch ranges must nest.
FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class BatchLog:
    """A table of numbered batches with idempotent writes."""

    spark: SparkSession
    folder: str
    types: Mapping[str, str]

    def append(self, batch: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        writer = df.select(*self.types).write.mode("overwrite")
        if self.has(batch):
            # A stateful stream saves its state only if the replayed batch is computed in full.
            writer.format("noop").save()
        else:
            writer.parquet(self.path(batch))
            mark_finished(self.spark, self.path(batch))

    def batches(self, since: int = 0) -> list[int]:
        """Return the sorted IDs of committed batches, starting at ``since``."""
        committed_ids = list_partition_numbers(
            self.spark, self.folder, "batch", finished=True
        )
        return [batch for batch in committed_ids if batch >= since]

    def begun(self) -> list[int]:
        """Return the sorted IDs of all batches, including uncommitted ones."""
        return list_partition_numbers(self.spark, self.folder, "batch")

    def newest(self, before: int | None = None) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        batch_ids = [
            batch for batch in self.begun() if before is None or batch < before
        ]
        return next(filter(self.has, reversed(batch_ids)), None)

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        types = {**self.types, "batch": "bigint"}
        selected_ids = self.batches() if batch_ids is None else batch_ids
        if not selected_ids:
            return create_small_dataframe(self.spark, [], types)
        reader = self.spark.read.schema(to_ddl(types)).option("basePath", self.folder)
        return reader.parquet(*map(self.path, selected_ids))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for logs in which each batch is a full snapshot of a report."""
        latest_id = self.newest(before)
        return self.read([] if latest_id is None else [latest_id]).drop("batch")

    def path(self, batch: int) -> str:
        """Return the path of a batch's folder."""
        return f"{self.folder}/batch={batch}"

    def has(self, batch: int) -> bool:
        """Return whether a batch is committed."""
        return is_finished(self.spark, self.path(batch))


class CompactingLog:
    """An append-only log that compacts small batches to reduce the number of folders scanned.

    Every ``FOLDERS_PER_MERGE`` consecutive batches are compacted into one folder, and those folders
    are compacted recursively in the same way. Folders whose average size reaches the target bucket
    size are skipped.

    Folders written by this instance are deleted one compaction after they are superseded, so
    in-flight scans can finish. Folders from earlier runs are only reported by ``superseded``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, types: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.types = types
        self._written: set[str] = set()

    def append(self, batch: int, df: DataFrame) -> None:
        """Write ``df`` as the next batch, unless that batch is already committed or compacted."""
        span = next(
            (span for span in self._spans() if self._log(span).has(batch // span)), 1
        )
        self._store(span, batch // span, df)
        if (batch + 1) % FOLDERS_PER_MERGE == 0:
            _delete_superseded_folders(self.spark, self._written, self.superseded())
            self._compact(batch + 1)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        active_parts, _ = self._parts()
        return _read_parquet_folders(
            self.spark, map(self._path, active_parts), self.types
        )

    def superseded(self) -> list[str]:
        """Return the folders that compaction has made obsolete."""
        _, superseded_parts = self._parts()
        return [self._path(part) for part in superseded_parts]

    def _spans(self) -> list[int]:
        return [1, *list_partition_numbers(self.spark, f"{self.folder}/merged", "span")]

    def _log(self, span: int) -> BatchLog:
        """Return the log whose folders hold ``span`` batches each."""
        folder = self.folder if span == 1 else f"{self.folder}/merged/span={span}"
        return BatchLog(self.spark, folder, self.types)

    def _path(self, part: range) -> str:
        return self._log(len(part)).path(part.start // len(part))

    def _parts(self) -> tuple[list[range], list[range]]:
        """Return the batch ranges of committed folders, split into active and superseded."""
        parts = [
            range(part_id * span, (part_id + 1) * span)
            for span in self._spans()
            for part_id in self._log(span).batches()
        ]
        active, superseded = [], []
        for part in sorted(parts, key=lambda part: (part.start, -len(part))):
            (superseded if active and part.start in active[-1] else active).append(part)
        return active, superseded

    def _store(self, span: int, part_id: int, df: DataFrame) -> None:
        log = self._log(span)
        is_new = not log.has(part_id)
        log.append(part_id, df)
        if is_new:
            self._written.add(log.path(part_id))

    def _compact(self, n_batches: int) -> None:
        span = FOLDERS_PER_MERGE
        while n_batches % span == 0:
            active_parts, _ = self._parts()
            parts = [
                part
                for part in active_parts
                if n_batches - span <= part.start < n_batches
            ]
            df = _read_parquet_folders(self.spark, map(self._path, parts), self.types)
            if len(parts) > 1 and estimate_size_bytes(df) < len(
                parts
            ) * _get_bucket_bytes(self.spark):
                self._store(span, n_batches // span - 1, df.hint("rebalance"))
            span *= FOLDERS_PER_MERGE


@dataclass(frozen=True)
class _SnapshotLayout:
    """Metadata for a snapshot that includes all change batches with an ID below ``number``.

    ``homes`` maps each bucket to the ID of the snapshot that stores it.
    """

    number: int = 0
    n_buckets: int = 1
    n_bytes: int = 0
    homes: Mapping[int, int] = field(default_factory=dict)


class KeyedTable:
    """A merge-on-read table with one row per key: a sorted, bucketed snapshot plus a change log.

    An upsert writes only the changed rows, and a lookup prunes buckets by the hash of ``bucket_by``
    (default: the key). After ``max_pending`` upserts, compaction rewrites the affected buckets, or
    all buckets if the table has outgrown its bucket count.

    Folders written by this instance are deleted one compaction after they are superseded, so
    in-flight scans can finish. Folders from earlier runs are only reported by ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        types: Mapping[str, str],
        max_pending: int = 16,
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.key = key
        self.types = types
        self.max_pending = max_pending
        self.bucket_by = bucket_by or key
        self._snapshots = BatchLog(spark, f"{folder}/snapshots", types)
        self._changes = BatchLog(
            spark, f"{folder}/changes", {**types, "removed": "boolean"}
        )
        self._written: set[str] = set()

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot from a materialized DataFrame, unless the table exists."""
        if self._snapshots.newest() is None and self._changes.newest() is None:
            self._write_snapshot(
                df, _SnapshotLayout(0, self._n_buckets_for(estimate_size_bytes(df)))
            )

    def upsert(self, df: DataFrame, remove_if: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Delete rows matching ``remove_if``."""
        layout = self._layout()
        batch = max([layout.number - 1, *self._changes.begun()]) + 1
        is_removed = lit(False) if remove_if is None else remove_if
        self._changes.append(batch, df.withColumn("removed", is_removed))
        self._written.add(self._changes.path(batch))
        if batch + 1 - layout.number >= self.max_pending:
            _delete_superseded_folders(self.spark, self._written, self.superseded())
            self._compact(layout, batch + 1)

    def read(self) -> DataFrame:
        """Read the latest snapshot with pending changes applied."""
        layout = self._layout()
        return self._merged(self._buckets(layout, layout.homes), self._pending(layout))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows whose ``bucket_by`` value occurs in the materialized ``keys_df``."""
        layout = self._layout()
        parts = self._buckets(layout, self._buckets_of(keys_df, layout)), self._pending(
            layout
        )
        values_df = keys_df.select(self.bucket_by)
        matches = [
            join_null_safe(df, values_df, values_df.columns, "left_semi")
            for df in parts
        ]
        return self._merged(*matches)

    def superseded(self) -> list[str]:
        """Return the folders that compaction has made obsolete."""
        layout = self._layout()
        unused_ids = set(self._snapshots.begun()) - set(layout.homes.values())
        logs = (self._snapshots, sorted(unused_ids)), (
            self._changes,
            self._changes.begun(),
        )
        return [
            log.path(n)
            for log, batch_ids in logs
            for n in batch_ids
            if n < layout.number
        ]

    def _layout(self) -> _SnapshotLayout:
        latest_id = self._snapshots.newest()
        if latest_id is None:
            return _SnapshotLayout()
        meta = Folder(self.spark, self._snapshots.path(latest_id)).read_json("_layout")
        return _SnapshotLayout(
            latest_id, meta["n_buckets"], meta["n_bytes"], dict(meta["homes"])
        )

    def _pending(self, layout: _SnapshotLayout) -> DataFrame:
        return self._changes.read(self._changes.batches(since=layout.number))

    def _bucket(self, layout: _SnapshotLayout) -> Column:
        return pmod(xxhash64(self.bucket_by), lit(layout.n_buckets)).alias("bucket")

    def _buckets_of(self, df: DataFrame, layout: _SnapshotLayout) -> set[int]:
        if layout.n_buckets == 1:
            return {0}
        return {
            row.bucket for row in df.select(self._bucket(layout)).distinct().collect()
        }

    def _buckets(self, layout: _SnapshotLayout, buckets: Iterable[int]) -> DataFrame:
        snapshot_ids = {
            bucket: layout.homes[bucket] for bucket in buckets if bucket in layout.homes
        }
        paths = [
            f"{self._snapshots.path(snapshot_id)}/bucket={bucket}"
            for bucket, snapshot_id in snapshot_ids.items()
        ]
        return _read_parquet_folders(self.spark, paths, self.types)

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = keep_last(changes_df, [self.key], ["batch"])
        unchanged_df = join_null_safe(
            snapshot_df, changes_df.select(self.key), [self.key], "left_anti"
        )
        return unchanged_df.unionByName(
            latest_df.filter("NOT removed").select(*self.types)
        )

    def _n_buckets_for(self, n_bytes: int) -> int:
        return min(n_bytes // _get_bucket_bytes(self.spark) + 1, MAX_BUCKETS)

    def _compact(self, layout: _SnapshotLayout, new_snapshot_id: int) -> None:
        changes_df = self._pending(layout)
        n_buckets = self._n_buckets_for(
            layout.n_bytes + estimate_size_bytes(changes_df)
        )
        if n_buckets > 2 * layout.n_buckets:
            affected = set(layout.homes)
        else:
            n_buckets, affected = layout.n_buckets, self._buckets_of(changes_df, layout)
        stale_df = self._buckets(layout, affected)
        snapshot_ids = {
            bucket: snapshot_id
            for bucket, snapshot_id in layout.homes.items()
            if bucket not in affected
        }
        base_layout = _SnapshotLayout(
            new_snapshot_id,
            n_buckets,
            layout.n_bytes - estimate_size_bytes(stale_df),
            snapshot_ids,
        )
        self._write_snapshot(self._merged(stale_df, changes_df), base_layout)

    def _write_snapshot(self, df: DataFrame, base_layout: _SnapshotLayout) -> None:
        """Write ``df`` as the buckets not in ``base_layout``. Rebalancing splits skewed buckets."""
        folder = Folder(self.spark, self._snapshots.path(base_layout.number))
        bucketed_df = df.select(*self.types, self._bucket(base_layout)).hint(
            "rebalance", "bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions("bucket", self.bucket_by)
        sorted_df.write.mode("overwrite").partitionBy("bucket").parquet(folder.location)
        self._written.add(folder.location)

        buckets = list_partition_numbers(self.spark, folder.location, "bucket")
        snapshot_ids = {
            **base_layout.homes,
            **dict.fromkeys(buckets, base_layout.number),
        }
        n_bytes = estimate_size_bytes(
            self.spark.read.schema(to_ddl(self.types)).parquet(folder.location)
        )
        meta = {
            "n_buckets": base_layout.n_buckets,
            "n_bytes": base_layout.n_bytes + n_bytes,
        }
        folder.write_json("_layout", {**meta, "homes": sorted(snapshot_ids.items())})
        mark_finished(self.spark, folder.location)


def _get_bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_SETTING, str(DEFAULT_BUCKET_BYTES)))


def _read_parquet_folders(
    spark: SparkSession, folders: Iterable[str], types: Mapping[str, str]
) -> DataFrame:
    if not (paths := list(folders)):
        return create_small_dataframe(spark, [], types)
    return spark.read.schema(to_ddl(types)).parquet(*paths, recursiveFileLookup=True)


def _delete_superseded_folders(
    spark: SparkSession, written: set[str], superseded: Iterable[str]
) -> None:
    """Delete the ``superseded`` folders that this run wrote, and remove them from ``written``."""
    for path in written.intersection(superseded):
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        written.remove(path)
