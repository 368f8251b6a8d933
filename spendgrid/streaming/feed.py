"""Read tables as file streams and run checkpointed streaming queries.

A job processes all available data and then exits. When restarted with the same output folder, it
resumes from its checkpoint and processes the new files.
"""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, struct

from spendgrid.runtime.files import find_first_data_file, is_folder
from spendgrid.runtime.scratch import scratch_scope
from spendgrid.runtime.sizing import count_files, repartition_if_small
from spendgrid.schema import TABLES, to_ddl
from spendgrid.sources.csv import read_csv_stream
from spendgrid.sources.output import Output
from spendgrid.sources.tables import (
    Source,
    conform_to_schema,
    is_csv_path,
    read_table,
    get_table_path,
)

logger = logging.getLogger(__name__)

# Split a backlog into at least this many batches, so an interruption loses only part of the work.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000
_MIN_ROWS_PER_FILE = 2_000

# State keys never expire, so state must be stored on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    source: Source, name: str, out: Output, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table ``name`` as a stream, validating its schema and converting NaN to null.

    A folder of Parquet or CSV files is streamed in place. A single file is treated as a static
    backlog: it is split once into several files in the output folder and streamed from there.
    """
    spark, types = out.spark, TABLES[name]
    path = get_table_path(spark, source, name)
    if not is_folder(spark, path):
        backlog = out.once(
            "backlog",
            lambda folder: _split_into_files(
                read_table(spark, source, name), name, folder
            ),
        )
        path = backlog.path(f"{name}.parquet")
    max_files = files_per_batch or default_files_per_batch(spark, path)
    if is_csv_path(spark, path):
        return read_csv_stream(spark, path, types, max_files)
    schema = (
        spark.read.parquet(path).schema
        if find_first_data_file(spark, path)
        else to_ddl(types)
    )
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    return conform_to_schema(reader.parquet(path), name)


def default_files_per_batch(spark: SparkSession, folder: str) -> int:
    """Return a default ``maxFilesPerTrigger`` based on the current file count of ``folder``."""
    n_files = count_files(spark.read.format("binaryFile").load(folder))
    target_size = math.ceil(n_files / MIN_BATCHES)
    max_size = (n_files - 1) // (MIN_BATCHES - 1)
    return max(min(target_size, max_size, MAX_FILES_PER_BATCH), 1)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task. An aggregation combines
    them before the shuffle, and treats a key as new if it has not appeared in another batch.
    """
    payload = first(struct(*[name for name in df.columns if name != key]))
    aggregated_df = (
        with_batch_timestamp(df)
        .groupBy(key)
        .agg(payload.alias("_row"), is_new_key().alias("_is_new"))
    )
    return aggregated_df.filter("_is_new").select(key, "_row.*")


def with_batch_timestamp(df: DataFrame) -> DataFrame:
    """Add the micro-batch start time as ``_batch_time``. The value is stable across replays."""
    return df.withColumn("_batch_time", current_timestamp())


def is_new_key() -> Column:
    """Return an aggregate that is true if all rows in a group have the same ``_batch_time``."""
    return F.min("_batch_time") == F.max("_batch_time")


def run_stream(
    df: DataFrame, out: Output, mode: str, handler: Callable[[DataFrame, int], object]
) -> None:
    """Call ``handler`` with each available micro-batch and its ID, blocking until all are done.

    An interrupted batch is replayed on restart, so ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(out.spark):
            handler(batch_df, batch_id)
        logger.info("stored batch %d in %s", batch_id, out.location)

    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", out.path("checkpoint"))
        .trigger(availableNow=True)
    )
    with _use_default_settings(out.spark, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that the session has not set. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _split_into_files(df: DataFrame, name: str, folder: Output) -> None:
    """Write ``df`` as enough files for several batches, each of which can use all cores."""
    n_rows = df.count()
    n_cores = folder.spark.sparkContext.defaultParallelism
    rows_per_batch = max(math.ceil(n_rows / MIN_BATCHES), 1)
    rows_per_file = max(
        math.ceil(rows_per_batch / n_cores), min(rows_per_batch, _MIN_ROWS_PER_FILE)
    )
    writer = (
        repartition_if_small(df)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
    )
    writer.parquet(folder.claim(f"{name}.parquet"))
