"""Command-line interface: ``python -m spendgrid <job> --input <folder> --output <folder>``.

A job's options and help text come from its function's signature and docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from spendgrid.jobs import JOBS
from spendgrid.runtime.session import build_session
from spendgrid.schema import TABLES, SchemaError
from spendgrid.sources.output import Output
from spendgrid.sources.tables import Source, find_table_paths

_PREVIEW_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="spendgrid", description="Procurement analytics on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    if not (options["input"] or options["table"]):
        parser.error(f"{job.__name__} needs --input or --table")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spendgrid").setLevel(logging.INFO)
    spark = build_session(f"spendgrid {job.__name__}")
    try:
        options["source"] = _resolve_source(
            spark, options.pop("input"), options.pop("table")
        )
        if "output" in inspect.signature(job).parameters:
            result = job(spark, **options)
        else:
            writer = Output(spark, options.pop("output"))
            result = writer.write_table(job.__name__, job(spark, **options))
    except (FileExistsError, FileNotFoundError, SchemaError) as exc:
        parser.exit(1, f"{job.__name__}: {exc}\n")
    result.show(_PREVIEW_ROWS)


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.add_argument(
        "--input", metavar="FOLDER", help="holds <table>.parquet or .csv"
    )
    subparser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_location,
        metavar="NAME=PATH",
        help="the location of one table; may be repeated, and overrides --input",
    )
    subparser.add_argument(
        "--output", metavar="FOLDER", required=True, help="receives the results"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in ("spark", "source", "output"):
            value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                **(
                    {"action": "store_true"}
                    if value_type is bool
                    else {"type": value_type}
                ),
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
            )


def _table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with NAME one of {', '.join(TABLES)}"
        )
    return name, path


def _resolve_source(
    spark: SparkSession, folder: str | None, tables: list[tuple[str, str]]
) -> Source:
    if not tables:
        return folder
    return (find_table_paths(spark, folder) if folder else {}) | dict(tables)
