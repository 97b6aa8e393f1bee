"""Filter a table scan to an arbitrarily large subset of its files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod

from shelfcast.sources.storage import list_files

_FILE_STAMP_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_NUM_STAMP_BUCKETS = 1 << 16


def file_stamp() -> Column:
    """Return a hash of each row's source file metadata, which changes on rewrite. Only valid on a file scan."""
    return expr(_FILE_STAMP_EXPR).alias("file_stamp")


def list_file_stamps(spark: SparkSession, *paths: str) -> DataFrame:
    return list_files(spark, *paths).select(file_stamp())


def filter_by_files(df: DataFrame, files: DataFrame | None) -> DataFrame:
    """Filter a file scan to rows whose `file_stamp` is in `files`, or return it unchanged if `files` is None.

    Only hash bucket IDs are collected to the driver, and their number is bounded. Spark prunes files in other
    buckets, and a semi join removes the false positives caused by bucket collisions.
    """
    if files is None:
        return df
    buckets = (
        files.select(pmod("file_stamp", lit(_NUM_STAMP_BUCKETS))).distinct().collect()
    )
    in_list = "".join(f", {bucket}" for (bucket,) in buckets)
    pruned_df = df.filter(
        f"pmod({_FILE_STAMP_EXPR}, {_NUM_STAMP_BUCKETS}) IN (-1{in_list})"
    ).select("*", file_stamp())
    return pruned_df.join(files.select("file_stamp"), "file_stamp", "left_semi").drop(
        "file_stamp"
    )
