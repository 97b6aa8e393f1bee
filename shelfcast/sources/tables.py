"""Read and write tables in a data directory.

Each input is stored as `<name>.parquet` or `<name>.csv`, either a single file or a directory of files.
A manually maintained table, such as the promotion calendar, may also be the workbook `<name>.xlsx`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    format_string,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfcast.errors import StorageError
from shelfcast.schemas import Table
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.file_sets import filter_by_files
from shelfcast.sources.storage import HadoopDirectory, list_files, escape_glob
from shelfcast.sources.workbooks import WORKBOOK_READ_OPTIONS, read_sheet_table

_MISSING_COLUMN_SENTINEL = "<shelfcast: no such column in this file>"


def table_path(data_dir: str, table: Table, extension: str = "parquet") -> str:
    return f"{data_dir}/{table.name}.{extension}"


def read_parquet(
    spark: SparkSession, path: str, table: Table, files: DataFrame | None = None
) -> DataFrame:
    """Read `path` with the declared schema of `table`.

    Spark fills missing columns with nulls, which would look like weeks without sales, so the stored
    columns are validated first.
    """
    table.require(spark.read.parquet(path).columns, path)
    return _load_parquet(spark.read, path, table, files)


def _load_parquet(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: Table,
    files: DataFrame | None = None,
) -> DataFrame:
    """Load Parquet, checking each file of a multi-sender table for missing required string columns.

    Spark infers the schema from a single file, so the others must be checked at read time. Each checked column
    gets a sentinel default, which Spark fills in for the rows of any file that lacks the column.
    """
    schema = StructType.fromDDL(table.ddl)
    required_cols = [
        name
        for name, dtype in table.columns.items()
        if dtype == "string" and name not in table.optional
    ]
    checked_cols = required_cols if table.many_senders else []
    for name in checked_cols:
        schema[name].metadata = {"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"}
    df = reader.schema(schema).parquet(path)
    for name in checked_cols:
        error_message = format_string(
            f"{table.name} at %s lacks the column {name}", "_metadata.file_path"
        )
        df = df.filter(
            when(
                col(name) == _MISSING_COLUMN_SENTINEL, raise_error(error_message)
            ).otherwise(True)
        )
    return filter_by_files(df, files).select(
        *(col(name).alias(name, metadata={}) for name in table.columns)
    )


def _supported_extensions(table: Table) -> list[str]:
    return ["parquet", "csv", "xlsx"] if table.row_order else ["parquet", "csv"]


def find(spark: SparkSession, data_dir: str, table: Table) -> str | None:
    """Return the path of `table` in the first supported format found in `data_dir`, or None."""
    directory = HadoopDirectory(spark, data_dir)
    available = (
        extension
        for extension in _supported_extensions(table)
        if directory.has(f"{table.name}.{extension}")
    )
    return next(
        (table_path(data_dir, table, extension) for extension in available), None
    )


def resolve_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Like `find`, but raise `StorageError` if the table is missing."""
    if path := find(spark, data_dir, table):
        return path
    raise StorageError(
        f"{data_dir} holds no {table.name} as {' or '.join(_supported_extensions(table))}"
    )


def read_path(
    spark: SparkSession, path: str, table: Table, files: DataFrame | None = None
) -> DataFrame:
    """Read `path` as CSV or xlsx based on its extension, defaulting to Parquet. For `files`, see `filter_by_files`."""
    if path.endswith(".xlsx") and table.row_order:
        return read_sheet_table(spark, path, table)
    return (read_csv if path.endswith(".csv") else read_parquet)(
        spark, path, table, files
    )


def read_table(
    spark: SparkSession, data_dir: str, table: Table, files: DataFrame | None = None
) -> DataFrame:
    return read_path(spark, resolve_table_path(spark, data_dir, table), table, files)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that land in a Parquet table. The table must exist but may be empty."""
    path = table_path(data_dir, table)
    if list_files(spark, path).take(1):
        table.require(spark.read.parquet(path).columns, path)
    # The streaming file source rejects a literal path to a single file, but accepts a glob that matches it.
    pattern = f"{escape_glob(data_dir)}/{{{table.name}.parquet}}"
    return _load_parquet(_create_stream_reader(spark, files_per_batch), pattern, table)


def stream_workbook_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the xlsx files that land at any depth under `path`. Files must be placed atomically."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _create_stream_reader(spark, files_per_batch).load(
        path, "binaryFile", schema, **WORKBOOK_READ_OPTIONS
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files modified more than a week before the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame over the written files."""
    HadoopDirectory(rows.sparkSession, path).require_replaceable()
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a digest that changes when a file at or under `paths` is added, removed or rewritten.

    Only file metadata is read, never the contents.
    """
    digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    return list_files(spark, *paths).agg(concat_ws("-", count("*"), digest)).first()[0]
