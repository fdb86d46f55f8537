"""Tests for the command-line interface."""

import pytest

from chartstats import cli
from chartstats.catalog import FILE_JOBS, TABLE_JOBS
from tests.helpers import (
    HEADER,
    csv_line,
    read_text_lines,
    write_files,
    read_written_shards,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_help_shows_docstring_summary_for_every_job(capsys):
    for job in [*FILE_JOBS, *sum(TABLE_JOBS.values(), [])]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_profile_files_output_and_exit_code(tmp_path, out, capsys):
    paths = write_files(tmp_path, f"{HEADER}\n{csv_line()}\n{csv_line(tempo='fast')}")
    assert cli.main(["profile_files", *paths, "--output-dir", out, "--strict"]) == 1
    assert "not_numeric" in capsys.readouterr().err

    assert cli.main(["profile_files", *paths, "--output-dir", out, "--show", "5"]) == 0
    (line,) = read_text_lines(f"{out}/report")
    assert line in capsys.readouterr().out

    assert cli.main(["profile_files", *paths]) == 0
    assert capsys.readouterr().out == f"{line}\n"


def test_reports_missing_table(tmp_path, capsys):
    assert cli.main(["country_key_audit", "--data-dir", str(tmp_path)]) == 1
    assert "chart_entries.parquet" in capsys.readouterr().err


def test_passes_options_to_job(spark, odd_dir, out):
    options = ["--data-dir", odd_dir, "--output-dir", out, "--n-shards", "3"]
    assert cli.main(["merge_and_shard", *options, "--save-result", f"{out}/rows"]) == 0
    assert sorted(read_written_shards(f"{out}/shards")) == [1, 2, 3]
    assert spark.read.parquet(f"{out}/rows").count() == len(
        read_text_lines(f"{out}/shards")
    )
