"""Helpers for small files (JSON documents, completion markers) on any Hadoop file system."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any, Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Folder:
    """A directory of JSON documents, such as fitted statistics."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        """Return the path of the entry ``name``."""
        return f"{self.location}/{name}"

    def subfolder(self, name: str) -> Self:
        """Return the subdirectory ``name``."""
        return replace(self, location=self.path(name))

    def claim(self, name: str) -> str:
        """Take ownership of an entry that is about to be written and return its path.

        A hidden marker file records that this library owns the entry. An existing entry without a
        marker, such as an input table in a directory that is also used for output, raises
        ``FileExistsError`` instead of being overwritten.
        """
        marker_path = self.path(f".{name}.spendgrid")
        if not exists(self.spark, marker_path):
            if exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} exists and is not an earlier result"
                )
            write_text(self.spark, marker_path, "")
        return self.path(name)

    def once(self, name: str, write_fn: Callable[[Self], object]) -> Self:
        """Return the subdirectory ``name``, populating it with ``write_fn`` if not yet complete."""
        subdir = self.subfolder(name)
        if not is_finished(self.spark, subdir.location):
            write_fn(subdir)
            mark_finished(self.spark, subdir.location)
        return subdir

    def write_json(self, name: str, document: Any) -> None:
        """Write a small document to ``<name>.json``, preserving full float precision."""
        text = json.dumps(document, indent=2, ensure_ascii=False)
        write_text(self.spark, self.claim(f"{name}.json"), text + "\n")

    def read_json(self, name: str) -> Any:
        """Read the document ``<name>.json``."""
        return json.loads(read_text(self.spark, self.path(f"{name}.json")))


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to ``path`` so it resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_partition_numbers(
    spark: SparkSession, parent: str, name: str, finished: bool = False
) -> list[int]:
    """Return the sorted ``<name>=<number>`` partition values, fetched from the JVM in bulk."""
    marker = f"/{_FINISHED_MARKER}" if finished else ""
    escaped_parent = re.sub(r"[*?\[\]{}]", r"\\\g<0>", parent)
    fs, glob = resolve_hadoop_path(spark, f"{escaped_parent}/{name}=*{marker}")
    statuses = fs.globStatus(glob)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(map(int, re.findall(rf"/{name}=(\d+){marker}[,}}]", listing)))


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file at or below ``path``, or ``None``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def fingerprint_files(spark: SparkSession, path: str) -> dict[str, Any]:
    """Fingerprint ``path`` by file names, sizes and modification times, without reading data."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digest = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    summary = files_df.selectExpr(
        "count(*) AS n_files", "sum(length) AS n_bytes", digest
    ).first()
    return {"location": qualify_path(spark, path), **summary.asDict()}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a binary file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a binary file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def mark_finished(spark: SparkSession, directory: str) -> None:
    """Write the completion marker to ``directory``."""
    write_text(spark, f"{directory}/{_FINISHED_MARKER}", "")


def is_finished(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has a completion marker; an interrupted run leaves none."""
    return exists(spark, f"{directory}/{_FINISHED_MARKER}")
