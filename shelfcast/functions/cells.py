"""Parse text cells from retailer reports and promotion calendars.

Spark's casts are too lenient for these reports ("7d" and "NaN" parse as numbers, and "2025" as a date),
so casts are guarded by regular expressions for the accepted formats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    date_from_unix_date,
    lit,
    regexp_replace,
    substring,
    transform,
    translate,
    trim,
    try_add,
    try_to_timestamp,
    unix_date,
    when,
)

# Accepted formats: yyyy-MM-dd with an optional HH:mm:ss, M/d/yyyy, and ASCII decimals.
_YEAR_FIRST_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_MONTH_FIRST_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"

# A double represents every integer below this limit exactly.
_NUMBER_LIMIT = 1e15

_SPACE = r"\p{IsWhite_Space}"
_NON_SPACE = r"\P{IsWhite_Space}"


def is_blank(cell: Column) -> Column:
    """Check whether a cell is null, empty or only Unicode whitespace."""
    return cell.isNull() | ~cell.rlike(_NON_SPACE)


def is_filled(cell: Column) -> Column:
    """Check whether a date or number cell is non-null and non-empty after trimming ASCII spaces."""
    return cell.isNotNull() & (trim(cell) != "")


def parse_dates(cell: Column, formats: Column | None = None) -> Column:
    """Parse a cell as a date, discarding the time of day. Invalid dates become null.

    `formats` is an array of Spark datetime patterns that overrides the default formats where it is not null.
    If two patterns parse a cell as different dates, the cell is ambiguous and the result is null.
    """
    text = trim(cell)
    default_parsed = (
        when(text.rlike(_YEAR_FIRST_DATE_PATTERN), substring(text, 1, 10))
        .when(
            text.rlike(_MONTH_FIRST_DATE_PATTERN),
            regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast("date")
    )
    if formats is None:
        return default_parsed
    dates = transform(
        formats, lambda pattern: try_to_timestamp(text, pattern).cast("date")
    )
    return when(formats.isNull(), default_parsed).when(
        array_min(dates) == array_max(dates), array_min(dates)
    )


def parse_number(cell: Column) -> Column:
    """Parse a cell as a double, or return null if it is malformed, out of range or has thousands separators."""
    text = trim(cell)
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < _NUMBER_LIMIT), value)


def coerce_numeric(cell: Column) -> Column:
    """Parse a cell with `parse_number`, defaulting to zero for missing or invalid values."""
    return coalesce(parse_number(cell), lit(0.0))


def parse_serial_date(cell: Column, epoch: Column) -> Column:
    """Parse a spreadsheet serial date (days since `epoch`). Dates outside the years 1 to 9999 become null."""
    unix_day = try_add(unix_date(epoch), cell.try_cast("double").try_cast("int"))
    min_day, max_day = (
        unix_date(lit(bound).cast("date")) for bound in ("0001-01-01", "9999-12-31")
    )
    return when(unix_day.between(min_day, max_day), date_from_unix_date(unix_day))


def normal_sku(sku: Column) -> Column:
    """Normalise a SKU: trim it, uppercase ASCII letters and, if numeric, strip leading zeros and a trailing ".0"."""
    stripped = regexp_replace(sku, rf"\A{_SPACE}+|(?<={_NON_SPACE}){_SPACE}++\z", "")
    upper = translate(
        stripped, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )
    return regexp_replace(upper, r"\A0*(\d+)(?:\.0)?\z", "$1")
