"""Tests for shared storage, overwrite protection and versioned tables."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.errors import StorageError
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.storage import (
    CHECKPOINT_SETTING,
    SHARED_FILES_SETTING,
    checkpoint,
    get_checkpoint_dir,
    new_scratch_dir,
    materialize_parquet,
)
from shelfcast.sources.tables import fingerprint_files, write_table
from shelfcast.sources.versioned import CommitLog, PeriodPartitionedTable
from shelfcast.streaming import sinks
from tests.plan_log import PlanLog
from tests.tables import values


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_dir(spark, "job")
    assert get_checkpoint_dir(spark) == get_checkpoint_dir(spark)


def test_cluster_without_checkpoint_dir_raises():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StorageError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(cluster)


def test_cluster_rejects_local_dir_unless_declared_shared(
    cluster, configure, monkeypatch
):
    original_read_text = DataFrameReader.text

    def simulate_driver_only_file(reader, paths):
        df = original_read_text(reader, paths)
        Path(paths[0].removeprefix("file:")).unlink()
        return df

    monkeypatch.setattr(DataFrameReader, "text", simulate_driver_only_file)
    for _ in range(2):
        with pytest.raises(StorageError, match=SHARED_FILES_SETTING):
            get_checkpoint_dir(cluster)
    configure({SHARED_FILES_SETTING: "true"})
    assert cluster.conf.get(CHECKPOINT_SETTING) in get_checkpoint_dir(cluster)


def test_cluster_probes_shared_mount_once_and_reuses_it(cluster):
    assert (
        values(checkpoint(cluster.range(2)), "id")
        == values(materialize_parquet(cluster.range(2), "ids"), "id")
        == [(0,), (1,)]
    )
    assert cluster.conf.get(CHECKPOINT_SETTING) in get_checkpoint_dir(cluster)
    assert len(list(Path(cluster.conf.get(CHECKPOINT_SETTING)).glob("*/probe-*"))) == 1


def test_cluster_uses_checkpoint_dir_from_spark_context(cluster, tmp_path):
    cluster.conf.unset(CHECKPOINT_SETTING)
    cluster.sparkContext.setCheckpointDir(str(tmp_path / "with space é"))
    assert str(tmp_path) in get_checkpoint_dir(cluster)


@pytest.mark.parametrize("name", ["budget.txt", ".notes"])
@pytest.mark.parametrize("write", [write_table, write_csv])
def test_only_previous_job_outputs_are_overwritten(spark, tmp_path, write, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(StorageError, match="no job wrote"):
            write(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "keep me"

    write(spark.range(1), str(tmp_path / "table"))
    (tmp_path / "table/_SUCCESS").unlink()
    write(spark.range(1), str(tmp_path / "table"))
    (tmp_path / "table" / name).write_text("keep me too")
    with pytest.raises(StorageError, match="no job wrote"):
        write(spark.range(1), str(tmp_path / "table"))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "first").write_text("1")
    before = fingerprint_files(spark, str(tmp_path))
    assert fingerprint_files(spark, str(tmp_path)) == before
    (tmp_path / "second").write_text("2")
    assert fingerprint_files(spark, str(tmp_path)) != before


def test_commit_log_returns_latest_commit_and_rejects_stale_writer(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "log"))
    for version in range(10):
        base_commit = log.latest()
        assert base_commit["version"] == version
        log.commit(base_commit)
    with pytest.raises(StorageError, match="another job"):
        log.commit(base_commit)


def test_deleting_unused_folders_preserves_table_data(spark, tmp_path):
    table = PeriodPartitionedTable(spark, str(tmp_path), "id bigint", col("id") % 2)
    for id_range in ((0, 2), (2, 3), (4, 5)):
        table.replace(spark.range(*id_range))
    unused = table.unused_folders()
    assert len(unused) == 2
    for folder in unused:
        shutil.rmtree(folder)
    assert values(table.read(), "id") == [(1,), (4,)]
    assert table.unused_folders() == []


def test_incremental_table_compacts_parts_and_skips_replayed_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "FAN_IN", 2)
    table = sinks.IncrementalTable(
        spark, str(tmp_path), "id bigint", lambda df: df.agg(F.sum("id").alias("id"))
    )
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert values(table.read(), "id") == [(10,)]
    assert [part["level"] for part in table.log.latest()["parts"]] == [2, 0]


def test_keyed_table_lookup_avoids_full_scan(spark, tmp_path, event_dir, monkeypatch):
    monkeypatch.setattr(sinks, "ROW_GROUP_BYTES", 20_000)
    table = sinks.KeyedTable(
        spark, str(tmp_path), "id bigint", lambda df: df.distinct(), ["id"]
    )
    table.add(spark.range(300_000), 0)
    log = PlanLog(spark, event_dir)
    assert values(table.look_up(spark.range(299_988, 300_003)), "id") == [
        (n,) for n in range(299_988, 300_000)
    ]
    assert log.task_total("Input Metrics", "Records Read") < 100_000
