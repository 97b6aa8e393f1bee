"""Parquet tables with atomic commits, for clusters without a transactional table format.

Data is always written to new directories. A small commit file, written last, lists the directories that make
up the table, so a failed job leaves the previous version intact. Each table supports one writer at a time.
Data is never deleted because readers may still be using it; `unused_folders` lists candidates for cleanup.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfcast.sources.storage import HadoopDirectory


class CommitLog:
    """A log of consecutively numbered JSON commits, where the latest describes the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)

    def version(self) -> int:
        """Return the number of commits. Uses exponential search because a stream's log is too long to list."""
        bound = 1
        while self._folder.has(self._name(bound)):
            bound *= 2
        next_version = bisect_left(
            range(bound),
            True,
            bound // 2 + 1,
            key=lambda n: not self._folder.has(self._name(n)),
        )
        return next_version - 1

    def latest(self) -> dict:
        """Return the latest commit, or `{"version": 0}` if the log is empty."""
        version = self.version()
        return (
            json.loads(self._folder.read_text(self._name(version)))
            if version
            else {"version": 0}
        )

    def commit(self, base_commit: dict, **record: object) -> dict:
        """Commit `record` as the version after `base_commit`. Fails if another writer already committed it."""
        record["version"] = base_commit["version"] + 1
        self._folder.create_text(
            self._name(record["version"]), json.dumps(record, indent=1)
        )
        return record

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


class VersionedTable:
    """Base class for tables with a schema and a commit log that lists immutable data directories as `parts`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.log = CommitLog(spark, f"{path}/_commits")

    def unused_folders(self) -> list[str]:
        """Return the superseded or uncommitted data directories. Call only while no job is writing."""
        active_dirs = {part["folder"] for part in self._parts()}
        active_parent_dirs = {posixpath.dirname(directory) for directory in active_dirs}

        def find_unused(parent: str) -> Iterator[str]:
            for name in HadoopDirectory(self.spark, f"{self.path}/{parent}").names():
                directory = f"{parent}/{name}"
                if directory in active_parent_dirs:
                    yield from find_unused(directory)
                elif directory not in active_dirs and not name.startswith("_"):
                    yield f"{self.path}/{directory}"

        return list(find_unused("data"))

    def _parts(self) -> list[dict]:
        return self.log.latest().get("parts", [])

    def _write(self, rows: DataFrame, *partition_by: str, **options: object) -> str:
        directory = f"data/{uuid.uuid4().hex}"
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self.path}/{directory}"
        )
        return directory

    def _read(self, parts: Iterable[dict], schema: str | None = None) -> DataFrame:
        paths = [f"{self.path}/{part['folder']}" for part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema or self.schema).limit(0)
        return self.spark.read.schema(schema or self.schema).parquet(*paths)


class PeriodPartitionedTable(VersionedTable):
    """A table partitioned by calendar period. Updates overwrite whole partitions without reading older history.

    `period` is the partition expression. Its values may contain only letters, digits and hyphens.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, period: Column):
        super().__init__(spark, path, schema)
        self._period = period.cast("string")

    def periods_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct periods in `rows`. The result size is bounded by the calendar, not the row count."""
        return {period for (period,) in rows.select(self._period).distinct().collect()}

    def read(self, periods: set[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to `periods`."""
        return self._read(
            part
            for part in self._parts()
            if periods is None or part["period"] in periods
        )

    def replace(self, rows: DataFrame, **note: object) -> None:
        """Overwrite the partitions present in `rows` in a single commit, storing `note` as commit metadata."""
        base_commit = self.log.latest()
        # Write a few files per period instead of one per task; Spark splits oversized shuffle partitions.
        salted_df = rows.withColumns(
            {"period": self._period, "piece": pmod(xxhash64(*rows.columns), lit(4))}
        )
        directory = self._write(
            salted_df.hint("rebalance", "period", "piece").drop("piece"), "period"
        )
        names = HadoopDirectory(self.spark, f"{self.path}/{directory}").names()
        written_periods = [
            name.removeprefix("period=") for name in names if name.startswith("period=")
        ]
        parts = [
            part
            for part in base_commit.get("parts", [])
            if part["period"] not in written_periods
        ]
        parts += (
            {"period": period, "folder": f"{directory}/period={period}"}
            for period in written_periods
        )
        self.log.commit(base_commit, parts=parts, **note)
