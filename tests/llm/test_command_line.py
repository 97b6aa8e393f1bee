"""Tests for running corpus jobs from the CLI."""

from __future__ import annotations

import pyarrow.parquet as pq

from shelfcast.cli import discover_jobs, main
from shelfcast.llm import jobs


def test_cli_discovers_all_jobs_and_passes_options(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.cli.build_session", lambda *args: spark)
    commands = discover_jobs(jobs)
    recipe = '{"weights": {"src0": 1}, "max_epochs": 2}'
    argv = [
        "source_mix",
        "--data-dir",
        sample_dir,
        "--recipe",
        recipe,
        "--save",
        str(tmp_path / "mix"),
    ]
    assert len(commands) == 10 and main(argv, commands) == 0
    assert all(
        row["copies"] == 2 * (row["source"] == "src0")
        for row in pq.read_table(tmp_path / "mix").to_pylist()
    )
