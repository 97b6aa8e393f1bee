"""Write one xlsx workbook per value of a column, straight from the tasks to shared storage.

The unit of work is the sheet, whose size is bounded, and not the workbook. Sheets are sorted, compressed
and read back independently, so the task that completes a huge workbook only copies finished bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from xml.sax.saxutils import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    substring,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructField

from shelfcast.errors import OptionError
from shelfcast.sources.storage import HadoopDirectory, checkpoint
from shelfcast.sources.tasks import map_rows, reach_folder, spread
from shelfcast.sources.workbooks import CELL_SCHEMA
from shelfcast.sources.xlsx import (
    MAX_SHEET_ROWS,
    Workbook,
    compress_sheet,
    write_workbook,
)

_TEXT_OPEN = '<c t="inlineStr"><is><t xml:space="preserve">'
_TEXT_CLOSE = "</t></is></c>"

# Characters that XML cannot carry or would alter; the file format spells them _xHHHH_.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]"


def workbook_name(key: Column) -> Column:
    """A file name that is readable, legal everywhere and, through its digest, different for every key."""
    words = btrim(regexp_replace(key, r"[^A-Za-z0-9]+", "-"), lit("-"))
    stem = concat_ws(
        "-", nullif(substring(words, 1, 60), lit("")), substring(sha2(key, 256), 1, 32)
    )
    return concat(stem, lit(".xlsx"))


def write_workbooks(
    rows: DataFrame, path: str, key: str, line: str, sheet_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Write a workbook under `path` for each `key`, and return each `file_name` with its number of `sheets`.

    The column `line` numbers a key's rows from 1 and is not written. Files appear by renaming, which
    replaces an earlier workbook of the same key and makes retried tasks harmless.
    """
    url = HadoopDirectory(rows.sparkSession, path).create().url

    def bind(sheets: Iterator[tuple]) -> Iterator[tuple]:
        files, folder = reach_folder(url)
        for name, group in groupby(sheets, itemgetter(0)):
            draft = f"{folder}/.{uuid.uuid4().hex}.draft"
            with files.open_output_stream(draft) as target:
                count = write_workbook(target, map(itemgetter(2), group))
            files.move(draft, f"{folder}/{name}")
            yield name, count

    by_file = spread(_build_compressed_sheets(rows, key, line, sheet_rows), "file_name")
    written = map_rows(
        by_file.sortWithinPartitions("file_name", "sheet"),
        bind,
        "file_name string, sheets int",
    )
    return checkpoint(written)


def read_back(written: DataFrame, path: str) -> DataFrame:
    """The cells below the header in every `sheet` of the files that `write_workbooks` listed."""
    url = HadoopDirectory(written.sparkSession, path).url

    def cells(sheets: Iterator[tuple]) -> Iterator[tuple]:
        files, folder = reach_folder(url)
        for name, place in sheets:
            with files.open_input_file(f"{folder}/{name}") as source:
                yield from (
                    (name, place, *cell) for cell in Workbook(source).cells(place)
                )

    sheets = written.select(
        "file_name", explode(sequence(lit(1), "sheets")).alias("sheet")
    )
    return map_rows(
        spread(sheets, "file_name", "sheet"),
        cells,
        f"file_name string, sheet int, {CELL_SCHEMA}",
    )


def _build_compressed_sheets(
    rows: DataFrame, key: str, line: str, sheet_rows: int
) -> DataFrame:
    if not 2 <= sheet_rows <= MAX_SHEET_ROWS:
        raise OptionError(
            f"a sheet holds between 2 and {MAX_SHEET_ROWS} rows, header included"
        )
    shown = rows.drop(line).schema
    header = f"<row>{''.join(_TEXT_OPEN + escape(name) + _TEXT_CLOSE for name in shown.names)}</row>"

    def pack(lines: Iterator[tuple]) -> Iterator[tuple]:
        for sheet, group in groupby(lines, itemgetter(0, 1)):
            yield *sheet, compress_sheet(chain([header], map(itemgetter(2), group)))

    paged = rows.withColumn("_sheet", ceil(col(line) / (sheet_rows - 1)))
    xml = concat(lit("<row>"), *map(_cell_xml, shown), lit("</row>"))
    rendered = (
        spread(paged, key, "_sheet")
        .sortWithinPartitions(key, line)
        .select(workbook_name(col(key)).alias("file_name"), "_sheet", xml.alias("xml"))
    )
    return map_rows(
        rendered, pack, "file_name string, sheet int, packed binary", batch_rows=1
    )


def _cell_xml(field: StructField) -> Column:
    text = col(f"`{field.name}`").cast("string")
    if isinstance(field.dataType, NumericType):
        cell = concat(lit("<c><v>"), text, lit("</v></c>"))
    else:
        cell = concat(lit(_TEXT_OPEN), _escape_xml_text(text), lit(_TEXT_CLOSE))
    return coalesce(cell, lit("<c/>"))


def _escape_xml_text(text: Column) -> Column:
    for plain, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(plain), lit(entity))
    text = regexp_replace(text, r"_(?=x\p{XDigit}{4})", "_x005F_")
    spelled = transform(
        regexp_extract_all(text, lit("(?s)."), 0),
        lambda char: when(
            char.rlike(_INVALID_XML_CHARS), format_string("_x%04X_", F.ascii(char))
        ).otherwise(char),
    )
    return when(text.rlike(_INVALID_XML_CHARS), array_join(spelled, "")).otherwise(text)
