"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def parse_job_args(job, *options):
    return cli.build_parser().parse_args([job, "--data-dir", "data", *options])


def test_job_writes_to_specified_output_paths(sample_dir, tmp_path):
    path_args = [
        "--data-dir",
        sample_dir,
        "--output-dir",
        str(tmp_path),
        "--save",
        str(tmp_path / "rows"),
    ]
    assert cli.main(["forecast_report", "--horizon", "2", *path_args]) == 0
    assert pq.read_table(tmp_path / "rows").column_names[3:6] == [
        "week_01",
        "week_02",
        "total_forecast",
    ]
    assert list((tmp_path / "report").glob("*.csv"))


def test_missing_input_prints_error_and_returns_exit_code_one(tmp_path, capsys):
    assert cli.main(["series_profile", "--data-dir", str(tmp_path)]) == 1
    assert "holds no master_history" in capsys.readouterr().err


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    usage = cli.build_parser().format_help()
    assert [
        name
        for name in cli.get_all_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []
