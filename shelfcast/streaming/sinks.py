"""Exactly-once streaming sinks whose write cost scales with batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfcast.sources.storage import HadoopDirectory, checkpoint
from shelfcast.sources.tables import write_table
from shelfcast.sources.versioned import VersionedTable

# Number of parts at the same level that are compacted into one.
FAN_IN = 8

ROW_GROUP_BYTES = 8 << 20
_NUM_BUCKETS = 1 << 14


class AppendTable:
    """A plain Parquet table partitioned by batch, so a replayed batch overwrites its earlier output."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        HadoopDirectory(spark, path).create()

    def add(self, rows: DataFrame, batch_id: int) -> None:
        append_batch(rows, self._path, batch_id)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path).drop("batch")


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    write_table(rows, f"{path}/batch={batch_id}")


class IncrementalTable(VersionedTable):
    """A merge-on-read table of partial aggregates, which `merge` reduces to one row per key.

    `merge` must be commutative and associative, like sum or max. Each batch appends one part. Tiered
    compaction merges parts at the same level, so the part count and write amplification grow only
    logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def read(self) -> DataFrame:
        parts = self._parts()
        return self._merge(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Commit a batch's result unless it is already committed. `rows` must have one row per key."""
        last_commit = self.log.latest()
        if batch_id <= last_commit.get("batch_id", -1):
            return
        parts = [
            *last_commit.get("parts", []),
            {"folder": self._write(rows), "level": 0},
        ]
        while len(parts) >= FAN_IN and parts[-FAN_IN]["level"] == parts[-1]["level"]:
            compacted_df = self._merge(self._read(parts[-FAN_IN:]))
            parts[-FAN_IN:] = [
                {"folder": self._write(compacted_df), "level": parts[-1]["level"] + 1}
            ]
        self.log.commit(last_commit, parts=parts, batch_id=batch_id)


class KeyedTable(IncrementalTable):
    """An incremental table that supports key lookups without a full scan.

    Rows are sorted by a hash bucket of `keys` and written in small row groups. Predicate pushdown lets
    Parquet skip row groups that contain none of the requested buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema, merge)
        self._keys = list(keys)
        self._bucket = pmod(xxhash64(*keys), lit(_NUM_BUCKETS))

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `batch_df`."""
        keys_df = checkpoint(batch_df.select(self._keys).distinct())
        buckets_sql = "".join(
            f", {bucket}"
            for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        )
        stored_df = self._read(self._parts(), f"{self.schema}, bucket bigint").filter(
            f"bucket IN (-1{buckets_sql})"
        )
        return self._merge(
            stored_df.drop("bucket").join(keys_df, self._keys, "left_semi")
        )

    def _write(self, rows: DataFrame) -> str:
        sorted_df = (
            rows.withColumn("bucket", self._bucket)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        return super()._write(sorted_df, **{"parquet.block.size": ROW_GROUP_BYTES})
