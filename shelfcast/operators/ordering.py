"""Sort orders, date ranges and global row numbering."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from shelfcast.functions.dates import date_literal
from shelfcast.schemas import MASTER_HISTORY, SERIES_WEEK_KEY
from shelfcast.sources.storage import checkpoint

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


class DateRange(NamedTuple):
    """The minimum and maximum date of a table as literals, both null if it has no dated rows."""

    first: Column
    last: Column


def get_date_range(df: DataFrame, column: str = "week_end") -> DateRange:
    """Return a table's date range as literals, so that filters on it can be pushed down to file scans."""
    bounds: Sequence[date | None] = df.agg(F.min(column), F.max(column)).first()
    return DateRange(*map(date_literal, bounds))


def series_order() -> list[Column]:
    """Return the chronological sort order within a series: null dates last, ties broken by ingestion order."""
    return [asc_nulls_last("week_end"), asc("row_seq")]


def table_order() -> list[Column]:
    """Return the global sort order: by SKU, then retailer, then chronologically."""
    return [asc("sku"), asc("customer"), *series_order()]


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "sort_position"
) -> NumberedRows:
    """Sort a table and add 1-based row numbers, avoiding the single partition that a global window would use.

    Rows are indexed within each range partition, and only the partition sizes are collected to compute
    global offsets. The result is checkpointed in sorted order, so writing it needs no second sort.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    # Pass all offsets as one JSON literal; an array of thousands of separate literals would be slow to plan.
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    position = offset + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return NumberedRows(sorted_df.withColumn(output_col, position), sum(sizes.values()))


def to_master_history(master: DataFrame, major: Column, minor: Column) -> DataFrame:
    """Convert to the `master_history` schema, with `row_seq` ordered by the integer keys `major`, then `minor`.

    The keys are packed into a single long if they fit. Otherwise the rows must be sorted and numbered.
    """
    keyed = master.select(
        major.cast("long").alias("major"),
        minor.cast("long").alias("minor"),
        *SERIES_WEEK_KEY,
        "units",
    )
    bounds = keyed.agg(
        F.min("major"), F.max("major"), F.min("minor"), F.max("minor")
    ).first()
    major_lo, major_hi, minor_lo, minor_hi = (bound or 0 for bound in bounds)
    if (major_hi - major_lo + 1) * (minor_hi - minor_lo + 1) < 1 << 63:
        numbered = keyed.withColumn(
            "row_seq",
            (col("major") - major_lo) * (minor_hi - minor_lo + 1)
            + (col("minor") - minor_lo),
        )
    else:
        numbered = number_rows(keyed, ["major", "minor"], "row_seq").rows
    return numbered.select(*MASTER_HISTORY.columns)
