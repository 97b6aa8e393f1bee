"""Scan xlsx workbooks in parallel.

A sheet is a non-splittable compressed stream, so each is parsed by a single task; the file format limits
it to about a million rows. Only parsing runs in Python, and cell values are interpreted with Spark
expressions afterwards. Every scan takes a DataFrame with a binary `content` column and passes its other
columns through to each output row of that file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_replace, when, xxhash64
from pyspark.sql.types import StructType

from shelfcast.errors import DataQualityError
from shelfcast.functions.cells import parse_serial_date
from shelfcast.schemas import HEADERS, Table, ddl
from shelfcast.sources.storage import HadoopDirectory, checkpoint
from shelfcast.sources.tasks import map_rows, spread
from shelfcast.sources.xlsx import CORRUPT_FILE_ERRORS, Workbook

HEADER_SETTING = "spark.shelfcast.header"

WORKBOOK_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.{xlsx,XLSX}"}
CELL_SCHEMA = (
    "sheet_row int, sheet_column int, header string, kind string, cell_text string"
)

# Maximum rows buffered while checking that a whole file is readable. Larger files are parsed twice instead.
_HELD_ROWS = 200_000


def get_column_header(spark: SparkSession, column: str) -> str:
    """Return the workbook header for `column`: `spark.shelfcast.header.<column>` if set, otherwise the default."""
    return spark.conf.get(f"{HEADER_SETTING}.{column}", HEADERS[column])


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Load every xlsx file at or under `path` with Spark's binary file source."""
    return spark.read.format("binaryFile").options(**WORKBOOK_READ_OPTIONS).load(path)


def to_feed_workbooks(files: DataFrame, folder: str) -> DataFrame:
    """Project binary file source rows to the `feed_workbooks` schema, without `feed_id`.

    `file_name` is the path relative to `folder`. `file_id` is its hash, so it is stable as other files arrive.
    """
    depth = HadoopDirectory(files.sparkSession, folder).depth
    relative_path = regexp_replace(
        "path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]*(?=/)){{0,{depth}}}/", ""
    )
    return files.select(
        xxhash64(relative_path).alias("file_id"),
        relative_path.alias("file_name"),
        col("modificationTime").alias("received_at"),
        "content",
    )


def scan_cells(files: DataFrame) -> DataFrame:
    """Return one row per populated cell below the header of each file's first sheet, skipping unreadable files."""
    return _flat_map_workbooks(files, CELL_SCHEMA, Workbook.cells, if_unreadable=[])


def scan_workbooks(
    files: DataFrame, columns: Sequence[str], headers_only: bool = False
) -> DataFrame:
    """Return the rows of each file's first sheet, with a (kind, text) struct for each of `columns`.

    Columns are matched by header (see `get_column_header`), using the leftmost of any duplicates. Each row
    includes file metadata: `found` lists the matched columns and `epoch` is day zero for serial dates. Every
    file also emits a summary row with `sheet_row` 1, null cells and a `data_rows` count, so that empty and
    corrupt files appear in the output. For an unreadable file, `found`, `epoch` and `data_rows` are null.
    """
    expected_headers = {
        name: get_column_header(files.sparkSession, name) for name in columns
    }
    null_cells = [None] * len(expected_headers)

    def extract_rows(workbook: Workbook) -> Iterator[tuple]:
        headers, rows = workbook.sheet()
        header_positions = {
            header: column for column, header in reversed(headers.items())
        }
        found_cols = [
            name
            for name, header in expected_headers.items()
            if header in header_positions
        ]
        positions = [
            header_positions.get(header) for header in expected_headers.values()
        ]
        row_count = 0
        for row_num, row in rows:
            row_count += 1
            if not headers_only:
                yield row_num, found_cols, workbook.epoch, None, *map(
                    row.get, positions
                )
        yield 1, found_cols, workbook.epoch, row_count, *null_cells

    cells_ddl = ddl(dict.fromkeys(expected_headers, "struct<kind string, text string>"))
    schema = (
        f"sheet_row int, found array<string>, epoch date, data_rows bigint, {cells_ddl}"
    )
    return _flat_map_workbooks(
        files, schema, extract_rows, if_unreadable=[(1, None, None, None, *null_cells)]
    )


def read_sheet_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the single workbook at `path` as string columns, converting serial dates to date strings."""
    names = [name for name in table.columns if name != table.row_order]
    df = checkpoint(
        scan_workbooks(read_workbook_files(spark, path).select("content"), names)
    )
    summaries = df.filter(col("sheet_row") == 1).select("found").take(2)
    if len(summaries) != 1 or summaries[0].found is None:
        raise DataQualityError(f"{path} is not one readable workbook")
    table.require([table.row_order, *summaries[0].found], path)

    def extract_text(name: str) -> Column:
        cell = col(name)
        if name not in table.date_cells:
            return cell["text"]
        parsed_date = when(
            cell["kind"] == "number", parse_serial_date(cell["text"], col("epoch"))
        )
        return coalesce(parsed_date.cast("string"), cell["text"])

    row_order = col("sheet_row").cast("long").alias(table.row_order)
    return df.filter(col("sheet_row") > 1).select(
        row_order, *(extract_text(name).alias(name) for name in names)
    )


def _flat_map_workbooks(
    files: DataFrame,
    row_schema: str,
    extract_rows: Callable[[Workbook], Iterator[tuple]],
    if_unreadable: list[tuple],
) -> DataFrame:
    """Replace each file's `content` with the rows produced by `extract_rows`.

    A corrupt file yields `if_unreadable` instead, never partial results.
    """
    passthrough_schema = files.drop("content").schema

    def parse_workbook(content: bytes) -> Iterable[tuple]:
        try:
            rows = extract_rows(Workbook(BytesIO(content)))
            buffered_rows = list(islice(rows, _HELD_ROWS))
            overflow_count = sum(1 for _ in rows)
        except CORRUPT_FILE_ERRORS:
            return if_unreadable
        return (
            extract_rows(Workbook(BytesIO(content)))
            if overflow_count
            else buffered_rows
        )

    def parse_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*passthrough, *row)
            for *passthrough, content in records
            for row in parse_workbook(content)
        )

    schema = StructType([*passthrough_schema, *StructType.fromDDL(row_schema)])
    # Repartition because Spark sizes scan partitions by bytes, but each megabyte of xlsx takes about a second to parse.
    return map_rows(
        spread(files.select(*passthrough_schema.names, "content")),
        parse_partition,
        schema,
    )
