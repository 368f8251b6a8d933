"""Test the corpus queries against reference SQL in DuckDB and through the CLI."""

import pytest

from spendgrid.llm import __main__ as command_line
from spendgrid.llm import queries, queries_sql
from tests.support import assert_matches_sql, read_rows

REFERENCE_SQL = {
    queries.archive_round_trip: queries_sql.ARCHIVED_RECORDS,
    queries.benchmark_contamination: queries_sql.CONTAMINATED_WORDS,
    queries.near_duplicates: queries_sql.DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_tables, query):
    assert_matches_sql(query(spark, small_tables), REFERENCE_SQL[query], small_tables)


def test_cli_writes_shards_and_result_table(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["shards", "--input", small_tables, "--output", str(tmp_path)])
    (shard,) = read_rows(spark, tmp_path, "manifest")
    assert shard.n_rows == len(read_rows(spark, tmp_path, "shards_result")) > 0
    with pytest.raises(SystemExit, match="0"):
        command_line.main(["--help"])
