"""Test the command-line interface."""

import pytest

from spendgrid import cli
from spendgrid.jobs import JOBS
from tests.support import read_rows, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_job_prints_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__, "--help"])
        assert "--output" in capsys.readouterr().out


def test_report_is_written_under_job_name(spark, awkward_tables, tmp_path):
    path_args = ["--input", awkward_tables, "--output", str(tmp_path)]
    cli.main(["top_items_per_quadrant", *path_args, "--n-items", "2"])
    assert {
        row.position for row in read_rows(spark, tmp_path, "top_items_per_quadrant")
    } == {1, 2}


def test_missing_table_error_includes_table_name(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["key_profile", "--input", str(tmp_path), "--output", str(tmp_path)])
    assert "found no table raw_extract" in capsys.readouterr().err
