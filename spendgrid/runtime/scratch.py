"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A staged table cuts lineage, survives the loss of any executor, lets later passes read only the
columns they need, and has a known size, which is what broadcast decisions are based on.
"""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from pathlib import Path
from typing import Concatenate
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from spendgrid.runtime.files import resolve_hadoop_path, qualify_path, write_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

MAX_SUMMARY_ROWS = 20_000

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A location on shared storage that nothing has used yet."""
    return f"{_scope_folder.get() or _get_or_create_application_folder(spark)}/{name}-{uuid4().hex[:12]}"


def stage(rows: DataFrame, name: str, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a scan of that table.

    The scan belongs to ``spark`` if given. That takes a micro-batch out of its stream's private
    session, in which adaptive execution is off.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_summary(
    rows: DataFrame, name: str, max_rows: int = MAX_SUMMARY_ROWS
) -> DataFrame:
    """``stage`` for an aggregate that is usually tiny, such as one row per category.

    Up to ``max_rows`` are kept as constants in the plan, which saves writing and rescanning them.
    A larger result is staged like any other table.
    """
    first_rows = rows.limit(max_rows + 1).toArrow()
    if first_rows.num_rows > max_rows:
        return stage(rows, name)
    return rows.sparkSession.createDataFrame(first_rows, rows.schema)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free the tables staged inside the block when it ends; they must not be used afterwards."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, location = resolve_hadoop_path(spark, folder)
        file_system.delete(location, True)


def frees_scratch[**P](
    job: Callable[Concatenate[SparkSession, P], DataFrame],
) -> Callable[Concatenate[SparkSession, P], DataFrame]:
    """Make a job without an output folder keep its result and free all else that it staged."""

    @wraps(job)
    def run(spark: SparkSession, *arguments: P.args, **options: P.kwargs) -> DataFrame:
        outer_scope = copy_context()
        with scratch_scope(spark):
            return outer_scope.run(
                stage, job(spark, *arguments, **options), job.__name__
            )

    return run


def enable_checkpoints(spark: SparkSession) -> None:
    """Give iterative MLlib fits a place on shared storage where they can cut their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            f"{_get_or_create_application_folder(spark)}/checkpoints"
        )


def ship_package(spark: SparkSession) -> None:
    """Let Python tasks import this package, unless it was submitted as a zip file anyway."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{_get_or_create_application_folder(spark)}/{package.name}-{uuid4().hex[:12]}.zip"
    write_bytes(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def _get_shared_folder(spark: SparkSession) -> str:
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file:{Path(tempfile.gettempdir()).resolve()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


@cache
def _generate_application_name() -> str:
    return f"spendgrid-{uuid4().hex}"


def _get_or_create_application_folder(spark: SparkSession) -> str:
    """This application's own folder, made on first use and freed when the application ends."""
    folder = f"{_get_shared_folder(spark)}/{_generate_application_name()}"
    file_system, location = resolve_hadoop_path(spark, folder)
    if not file_system.exists(location):
        file_system.mkdirs(location)
        file_system.deleteOnExit(location)
    return folder
