"""Helpers for running file I/O in Spark tasks when there is no built-in source or sink."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, or round-robin if none are given, to parallelize expensive work on a small input.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
    batch_rows: int = 20_000,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of tuples, using Arrow batches to and from Python."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for chunk in batched(func(input_rows), batch_rows):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_partition, schema)


def reach_folder(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `HadoopDirectory.url` to an Arrow file system and path for use inside a task.

    Hadoop's s3a and s3n schemes are mapped to Arrow's s3.
    """
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", url))
