"""Read and write spreadsheet-compatible CSV (RFC 4180, UTF-8, one header per file)."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, assert_true, col, concat, explode, isnull, lit

from shelfcast.errors import DataQualityError
from shelfcast.schemas import Table, ddl
from shelfcast.sources.file_sets import file_stamp, filter_by_files
from shelfcast.sources.storage import HadoopDirectory, checkpoint, list_files
from shelfcast.sources.tasks import map_rows, reach_folder

# Spark's defaults would escape with backslashes and trim padded SKUs.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Each distinct header requires a separate scan.
MAX_HEADERS = 1000


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at `path`. Sort order is preserved across the part files."""
    HadoopDirectory(rows.sparkSession, path).require_replaceable()
    rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, table: Table, files: DataFrame | None = None
) -> DataFrame:
    """Read the CSV files at or under `path` with the declared schema of `table`, optionally limited to `files`.

    Every file's header is validated first, and column order may differ between files. A malformed record
    fails the read instead of shifting values between columns. Values may span lines, so files are not
    splittable and parallelism depends on the file count. Spark's parser may drop NUL characters.
    """
    listing = list_files(spark, path).select(
        "path", "_metadata.file_path", file_stamp()
    )
    headers_df = checkpoint(
        _read_headers(
            listing if files is None else listing.join(files, "file_stamp", "left_semi")
        )
    )
    distinct_headers = (
        headers_df.groupBy("header").agg(F.min("path")).take(MAX_HEADERS + 1)
    )
    if len(distinct_headers) > MAX_HEADERS:
        raise DataQualityError(
            f"the files under {path} have over {MAX_HEADERS} different first lines"
        )
    for header, sample_path in distinct_headers:
        table.require(header, sample_path)
    if not distinct_headers:
        return spark.createDataFrame([], table.ddl)
    if len(distinct_headers) == 1 and files is None:
        return _read_files(spark, path, distinct_headers[0].header, table, None)
    groups = (
        (header, headers_df.filter(col("header") == lit(header)))
        for header, _ in distinct_headers
    )
    return reduce(
        DataFrame.union,
        (
            _read_files(spark, path, header, table, group_df)
            for header, group_df in groups
        ),
    )


def _read_headers(listing: DataFrame) -> DataFrame:
    """Return the `path`, `file_stamp` and `header` of each file with a header. Reading stops after the header."""

    def extract_headers(entries: Iterator[tuple]) -> Iterator[tuple]:
        resolve_filesystem = cache(reach_folder)
        for path, url, stamp in entries:
            parent_url, _, name = url.rpartition("/")
            filesystem, directory = resolve_filesystem(parent_url)
            with filesystem.open_input_stream(f"{directory}/{unquote(name)}") as stream:
                records = csv.reader(
                    io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline="")
                )
                if header := next(filter(None, records), None):
                    yield path, stamp, header

    entries_df = listing.select("path", "file_path", "file_stamp")
    return map_rows(
        entries_df,
        extract_headers,
        "path string, file_stamp long, header array<string>",
    )


def _read_files(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    table: Table,
    files: DataFrame | None,
) -> DataFrame:
    """Read CSV files that share `header` and project them to the schema of `table`.

    A scan limited to `files` may also open other files, so malformed records raise only after the file filter.
    """
    schema = ddl(
        {
            f"cell_{index}": table.columns.get(name, "string")
            for index, name in enumerate(header)
        }
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    if files is None:
        df = reader.csv(path, schema, mode="FAILFAST")
    else:
        df = filter_by_files(
            reader.csv(
                path, f"{schema}, misfit string", columnNameOfCorruptRecord="misfit"
            ),
            files,
        )
        error_message = concat(lit(f"MALFORMED_RECORD in {path}: "), "misfit")
        df = df.withColumn(
            "fits", explode(array(assert_true(isnull("misfit"), error_message)))
        )
    columns = (
        (
            col(f"cell_{header.index(name)}")
            if name in header
            else lit(None).cast(dtype)
        ).alias(name)
        for name, dtype in table.columns.items()
    )
    return df.select(*columns)
