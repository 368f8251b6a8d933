"""Table size estimates and the broadcast and partitioning decisions based on them."""

from pyspark.sql import DataFrame, SparkSession

BROADCAST_SETTING = "spark.spendgrid.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 2**20

# Spark's minimum file split size under the default configuration.
_MIN_BYTES_PER_SPLIT = 4 * 2**20
_MIN_BYTES_PER_TASK = 100_000

_ROW_BYTES_UPPER_ESTIMATE = 1_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` is known to have at most ``max_rows`` rows.

    Skips the count if the size estimate is clearly too large.
    """
    return (
        estimate_size_bytes(df) <= max_rows * _ROW_BYTES_UPPER_ESTIMATE
        and df.count() <= max_rows
    )


def count_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return estimate_size_bytes(df) <= int(threshold)


def repartition_if_small(df: DataFrame, round_robin: bool = False) -> DataFrame:
    """Repartition a small DataFrame by its first column to parallelize expensive per-row work.

    A scan with fewer partitions than cores would otherwise leave cores idle. Larger or streaming
    DataFrames are returned unchanged. Set ``round_robin`` to use round-robin partitioning when the
    first column may be skewed.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(df)
    if not 2 * _MIN_BYTES_PER_TASK <= n_bytes < cores * _MIN_BYTES_PER_SPLIT:
        return df
    partition_cols = [] if round_robin else df.columns[:1]
    return df.repartition(min(cores, n_bytes // _MIN_BYTES_PER_TASK), *partition_cols)
