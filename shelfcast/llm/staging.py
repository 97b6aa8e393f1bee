"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.lookups import fits_broadcast
from shelfcast.sources.storage import new_scratch_dir
from shelfcast.sources.versioned import CommitLog

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to Parquet and read it back. Its shuffle files are then unused, so Spark may delete them eagerly."""
    spark = rows.sparkSession
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once into a table under `spark.checkpoint.dir`, which stays for the caller to read."""
    return _write(rows, new_scratch_dir(rows.sparkSession, label))


class ScratchDir:
    """A new folder under `spark.checkpoint.dir` for tables that are needed only inside a `with` block."""

    def __init__(self, spark: SparkSession, label: str):
        self._context = spark.sparkContext
        self._path = new_scratch_dir(spark, label)
        self._numbers = count()

    def stage(self, rows: DataFrame) -> DataFrame:
        return _write(rows, f"{self._path}/{next(self._numbers)}")

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        hadoop_path = self._context._jvm.org.apache.hadoop.fs.Path(self._path)
        hadoop_path.getFileSystem(self._context._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


class RunCheckpoint:
    """Track the completed steps of a run whose outputs are in `folder`. Changing `inputs` invalidates them.

    Each attempt writes to a new directory, which is committed only after its last write. Partial output from an
    interrupted attempt is therefore never read and needs no cleanup.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: str):
        self._folder, self._inputs = folder, inputs
        self._log = CommitLog(spark, f"{folder}/_progress")

    def output_of(self, step: str, write_fn: Callable[[str], object]) -> str:
        """Return the output directory of `step`, first calling `write_fn` with a new path if the step is incomplete."""
        last_commit = self._log.latest()
        completed_steps = (
            last_commit["finished"] if last_commit.get("inputs") == self._inputs else {}
        )
        if step not in completed_steps:
            completed_steps[step] = f"{step}-{uuid.uuid4().hex[:12]}"
            write_fn(f"{self._folder}/{completed_steps[step]}")
            self._log.commit(last_commit, inputs=self._inputs, finished=completed_steps)
        return f"{self._folder}/{completed_steps[step]}"


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the staged table's measured size is small enough, and a sort-merge join otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")
