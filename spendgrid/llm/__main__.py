"""Corpus query CLI: ``python -m spendgrid.llm <query> --input <folder> --output <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from spendgrid.llm import queries
from spendgrid.runtime.session import build_session
from spendgrid.sources.output import job_output

QUERIES = (
    queries.archive_round_trip,
    queries.main_texts,
    queries.languages,
    queries.license_scan,
    queries.quality_rules,
    queries.quality_scores,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.sentence_pieces,
    queries.shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, write its result to ``<query>_result.parquet``, and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="spendgrid.llm", description="Corpus operators on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        description = inspect.getdoc(query).replace("%", " percent")
        subparser = subparsers.add_parser(
            query.__name__, help=description, description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the results"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)

    query = options.query
    spark = build_session(f"spendgrid {options.query.__name__}")
    kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    with job_output(spark, options.output) as writer:
        writer.write_table(
            f"{query.__name__}_result", query(spark, options.input, **kwargs)
        ).show()


if __name__ == "__main__":
    main()
