"""Helpers for building and reading small test tables."""

from __future__ import annotations

import csv
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.operators.promotions import parse_promo_calendar

ALL_TABLES = [
    value for value in vars(schemas).values() if isinstance(value, schemas.Table)
]

# Fictional retailers, one per feed layout.
REGISTRY = [
    (1, "Alder", "two_channel"),
    (2, "Birch", "week_end"),
    (3, "Cedar", "week_start"),
]
RECEIVED_AT = datetime(2025, 1, 20, tzinfo=UTC)

_TREE_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "low_child": pa.int32(),
        "high_child": pa.int32(),
        "leaf_value": pa.float64(),
    }
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    schemas.SAVED_MODEL.columns["nodes"]: pa.list_(_TREE_NODE_TYPE),
}


def week(number: int, days: int = 0) -> date:
    """Return the Saturday `number` weeks after 2025-01-04, offset by `days`."""
    return date(2025, 1, 4) + timedelta(weeks=number, days=days)


def as_arrow(table: schemas.Table, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order, filling missing trailing values with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def write_rows(path: Path, table: schemas.Table, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), path, row_group_size=2_000)


def write_input_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write every input table from `rows`, keyed by table name. Omitted tables are written empty."""
    for table in ALL_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, rows.get(table.name, ()))
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_csv_folder(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read a CSV directory with the standard library parser and return its header and records in file order."""
    header, records = [], []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *file_records = csv.reader(csv_file)
        records += file_records
    return header, records


def make_master_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a single-retailer master DataFrame from (sku, week_end, units) tuples, numbered in input order."""
    numbered_rows = [(seq, "shop", *row) for seq, row in enumerate(rows, 1)]
    return spark.createDataFrame(as_arrow(schemas.MASTER_HISTORY, numbered_rows))


def make_calendar_df(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Build a parsed calendar from (sku, start, end, regular price, promo price) tuples, numbered in input order."""
    raw_rows = [
        (seq, *(None if cell is None else str(cell) for cell in row))
        for seq, row in enumerate(rows, 1)
    ]
    return parse_promo_calendar(
        spark.createDataFrame(as_arrow(schemas.PROMO_CALENDAR, raw_rows))
    )


def values(rows: DataFrame, *columns: str, by: str | None = None) -> list[tuple]:
    """Collect `columns` as tuples, sorted by the `by` column if given, otherwise by `columns`."""
    return [
        tuple(row)
        for row in rows.orderBy(by or list(columns)).select(*columns).collect()
    ]
