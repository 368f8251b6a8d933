"""Helpers to build a Spark session, create small DataFrames and run actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendgrid.schema import to_ddl

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every Column operation more than doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# The JVM never JIT-compiles a method whose bytecode exceeds this size, however often it runs.
_MAX_COMPILED_METHOD_BYTES = 8_000


def build_session(
    app_name: str = "spendgrid", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with library defaults; master and resources are left to ``spark-submit``."""
    conf = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def wide_expressions(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    This speeds up actions that evaluate dozens of expressions per row and does not affect results.
    """
    previous_limit = spark.conf.get(_METHOD_LIMIT_SETTING)
    spark.conf.set(
        _METHOD_LIMIT_SETTING, min(int(previous_limit), _MAX_COMPILED_METHOD_BYTES)
    )
    try:
        yield
    finally:
        if int(previous_limit) > _MAX_COMPILED_METHOD_BYTES:
            spark.conf.set(_METHOD_LIMIT_SETTING, previous_limit)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(to_ddl(types))
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 10
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This overlaps one action's planning and straggler tasks with another's work. The threads inherit
    the caller's job group and scheduler pool, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
