"""Write job results to an output folder."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendgrid.runtime.files import Folder
from spendgrid.runtime.scratch import new_scratch_path, scratch_scope
from spendgrid.runtime.session import run_concurrently
from spendgrid.sources.csv import write_csv


@dataclass(frozen=True)
class Output(Folder):
    """A writer for named outputs in one folder. Reusing a name overwrites only that output."""

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet`` and return a DataFrame that reads from it."""
        path = self.claim(f"{name}.parquet")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Write tables concurrently and return DataFrames that read them, in argument order."""
        write_tasks = [
            partial(self.write_table, name, df) for name, df in tables.items()
        ]
        return run_concurrently(self.spark, write_tasks)

    def read_table(self, name: str) -> DataFrame:
        """Read ``<name>.parquet``."""
        return self.spark.read.parquet(self.path(f"{name}.parquet"))

    def write_json_lines(self, name: str, df: DataFrame) -> DataFrame:
        """Write JSON Lines to the folder ``<name>.json`` and return a DataFrame that reads it."""
        path = self.claim(f"{name}.json")
        df.write.mode("overwrite").json(path)
        return self.spark.read.schema(df.schema).json(path)

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write the folder ``<name>.csv`` and return its path."""
        path = self.claim(f"{name}.csv")
        write_csv(df, path)
        return path


@contextmanager
def job_output(spark: SparkSession, folder: str | None) -> Iterator[Output]:
    """Open a job's output folder, by default a new one in the application's scratch space.

    Intermediate tables are released when the context exits, so any DataFrame the job returns must
    read from the output folder or from the inputs.
    """
    output = Output(spark, folder or new_scratch_path(spark, "output"))
    with scratch_scope(spark):
        yield output
