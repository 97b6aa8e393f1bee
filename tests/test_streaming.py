"""Streaming jobs match their batch results regardless of arrival order, micro-batch size and restarts."""

from __future__ import annotations

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.cli import get_all_jobs
from shelfcast.errors import StorageError
from shelfcast.plans.ingest.workbooks import (
    master_build_from_workbooks,
    workbook_validation,
)
from shelfcast.schemas import LAYOUTS
from shelfcast.streaming import sinks
from shelfcast.streaming.ingest import stream_master_ingest, stream_workbook_ingest
from shelfcast.streaming.runner import TriggerConfig
from shelfcast.streaming.totals import stream_weekly_totals, weekly_totals_table
from tests.compare import assert_same_rows, run_reference_sql
from tests.tables import REGISTRY, write_input_tables, values
from tests.xlsx_samples import workbook

FEEDS = [layout.table.name for layout in LAYOUTS]
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


class FileArrivalSimulator:
    """Copy a data directory and deliver the selected tables in three shuffled chunks."""

    def __init__(self, source: str, folder: Path, tables: list[str]):
        self.path = str(shutil.copytree(source, folder))
        self._tables = {}
        for name in tables:
            path = folder / f"{name}.parquet"
            table = pq.read_table(path)
            self._tables[path] = table.take(
                random.Random(5).sample(range(len(table)), len(table))
            )
            path.unlink()
            path.mkdir()

    def deliver(self, *chunk_ids: int) -> None:
        for path, table in self._tables.items():
            for chunk_id in chunk_ids:
                pq.write_table(table[chunk_id::3], path.parent / "in-transit")
                (path.parent / "in-transit").rename(path / f"{chunk_id}.parquet")


def run_with_restart(
    job, spark, simulator, output_dir, monkeypatch, sink_cls=sinks.IncrementalTable
):
    """Process a third of the input, inject a failure after the next batch is written, then restart and finish."""
    original_add = sink_cls.add

    def add_then_fail(self, rows, batch_id):
        original_add(self, rows, batch_id)
        raise RuntimeError("power cut")

    simulator.deliver(0)
    job(spark, simulator.path, str(output_dir))
    simulator.deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(sink_cls, "add", add_then_fail)
        job(spark, simulator.path, str(output_dir), pace=ONE_FILE_PER_BATCH)
    return job(spark, simulator.path, str(output_dir), pace=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_master_upsert", FEEDS),
        ("stream_weekly_totals", FEEDS),
        ("stream_promo_tracking", FEEDS),
        ("stream_next_week_forecast", ["master_history"]),
    ],
)
def test_incremental_tables_process_rows_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, name, tables
):
    monkeypatch.setattr(sinks, "FAN_IN", 2)
    simulator = FileArrivalSimulator(odd_dir, tmp_path / "in", tables)
    result = run_with_restart(
        get_all_jobs()[name], spark, simulator, tmp_path / "out", monkeypatch
    )
    assert_same_rows(result, run_reference_sql(name, odd_dir))


def test_workbook_stream_matches_batch_master_and_validation(
    spark, odd_dir, tmp_path, monkeypatch
):
    simulator = FileArrivalSimulator(odd_dir, tmp_path / "in", ["feed_workbooks"])
    output_dir = tmp_path / "out"
    log_df = run_with_restart(
        stream_workbook_ingest,
        spark,
        simulator,
        output_dir,
        monkeypatch,
        sinks.AppendTable,
    )
    master_df = spark.read.parquet(str(output_dir / "master")).drop("batch")
    assert_same_rows(master_df, master_build_from_workbooks(spark, odd_dir))
    status_columns = ["file_id", "customer", "status"]
    assert values(log_df, *status_columns) == values(
        workbook_validation(spark, odd_dir), *status_columns
    )
    master_rows = values(master_df, "file_id", "week_end", "units")
    for file_id, *stats in values(
        log_df,
        "file_id",
        "loaded_rows",
        "loaded_units",
        "first_week_end",
        "last_week_end",
    ):
        units = [units for source_id, _, units in master_rows if source_id == file_id]
        week_ends = [
            week_end
            for source_id, week_end, _ in master_rows
            if source_id == file_id and week_end
        ]
        assert stats == [
            len(units),
            sum(units),
            min(week_ends, default=None),
            max(week_ends, default=None),
        ]


def test_new_xlsx_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", feed_registry=REGISTRY, workbook_senders=[("2", 2)]
    )
    inbox = tmp_path / "inbox"
    (inbox / "2").mkdir(parents=True)
    for units in (4, 5):
        sheet = [["SKU", "Week End", "Net Units"], ["X", 45661, units]]
        (inbox / "2" / f"week {units}.xlsx").write_bytes(workbook(sheet))
        log_df = stream_workbook_ingest(
            spark, input_dir, str(tmp_path / "out"), workbook_dir=str(inbox)
        )
    assert values(log_df, "customer", "loaded_units") == [("Birch", 4), ("Birch", 5)]


def test_polling_stream_ingests_new_files_and_is_readable_while_running(
    spark, odd_dir, tmp_path
):
    simulator = FileArrivalSimulator(odd_dir, tmp_path / "in", FEEDS)
    output_dir = str(tmp_path / "out")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_weekly_totals,
            spark,
            simulator.path,
            output_dir,
            pace=TriggerConfig(poll_seconds=1),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            simulator.deliver(0, 1, 2)
            # Wait twice: the first call may return after a poll that started before the last file arrived.
            for _ in range(2):
                query.processAllAvailable()
            snapshot = weekly_totals_table(spark, output_dir).read().toArrow()
        finally:
            query.stop()
    assert_same_rows(snapshot, run_reference_sql("stream_weekly_totals", odd_dir))
    assert_same_rows(future.result(), snapshot)


def test_sink_rejects_stream_with_different_checkpoint(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    stream_weekly_totals(spark, odd_dir, output_dir, str(tmp_path / "progress"))
    with pytest.raises(StorageError, match="another progress folder"):
        stream_weekly_totals(spark, odd_dir, output_dir, str(tmp_path / "elsewhere"))
    assert_same_rows(
        weekly_totals_table(spark, output_dir).read(),
        run_reference_sql("stream_weekly_totals", odd_dir),
    )
