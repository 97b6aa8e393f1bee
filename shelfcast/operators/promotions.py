"""Parse the promotion calendar and match it to sales with a binned range join.

Joining on SKU alone would compare every sales row of a product with all of its promotions. Instead,
dates are binned into eight-week blocks, and a promotion is split into one *span* per block it overlaps: a
bitmask of the days it covers in that block. Each sales row is then compared only with the spans of its own
SKU and block, whose number is bounded regardless of duplicates or overlaps in the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    unix_date,
    when,
)

from shelfcast.functions.cells import is_blank, is_filled, parse_dates, parse_number
from shelfcast.functions.measures import bit_mask, discount_depth
from shelfcast.operators.lookups import lookup_join
from shelfcast.operators.ordering import DateRange, get_date_range

BLOCK_DAYS = 56
SPAN_KEY = ["sku", "block", "days"]

_DATE_COLUMNS = ("start_date", "end_date")
_PRICE_COLUMNS = ("map_price", "promo_price", "super_promo_price")


def parse_promo_calendar(raw: DataFrame) -> DataFrame:
    """Parse the calendar's dates and prices, and derive each row's `discount` and `status`.

    A promotion is "usable" if it has a SKU and a valid date range, even if its prices cannot be parsed.
    """
    start, end = map(col, _DATE_COLUMNS)
    status = (
        when(is_blank(col("sku")), "no_sku")
        .when(start <= end, "usable")
        .when(start > end, "reversed")
        .otherwise("no_dates")
    )
    return raw.select(
        "promo_seq",
        "sku",
        *(parse_dates(col(name)).alias(name) for name in _DATE_COLUMNS),
        *(parse_number(col(name)).alias(name) for name in _PRICE_COLUMNS),
    ).withColumns(
        {
            "discount": discount_depth(col("map_price"), col("promo_price")),
            "status": status,
        }
    )


def unreadable_dates(raw: DataFrame) -> DataFrame:
    """Return the raw calendar rows with a non-blank date that cannot be parsed."""
    start_invalid, end_invalid = (
        is_filled(cell) & parse_dates(cell).isNull() for cell in map(col, _DATE_COLUMNS)
    )
    return raw.filter(start_invalid | end_invalid)


def usable(calendar: DataFrame) -> DataFrame:
    return calendar.filter(col("status") == "usable")


def date_block_id(day: Column) -> Column:
    return floor(unix_date(day) / BLOCK_DAYS).cast("int")


def span_covers_day(day: Column) -> Column:
    """Return whether a span's `days` bitmask includes `day`. The span must be in the same block as `day`."""
    return bit_get("days", pmod(unix_date(day), lit(BLOCK_DAYS))) == 1


def build_promo_spans(calendar: DataFrame, date_range: DateRange) -> DataFrame:
    """Split usable promotions into spans (`block`, `days`), clipped to `date_range` to bound open-ended ones."""
    first_day = col("first_day")
    last_day = col("last_day")
    block = col("block")
    clipped = calendar.withColumns(
        {
            "first_day": greatest("start_date", date_range.first),
            "last_day": least("end_date", date_range.last),
        }
    )
    is_active = (
        (col("status") == "usable")
        & date_range.first.isNotNull()
        & (first_day <= last_day)
    )
    blocks = when(
        is_active, sequence(date_block_id(first_day), date_block_id(last_day))
    )
    low_bit = greatest(unix_date(first_day) - block * BLOCK_DAYS, lit(0))
    high_bit = least(unix_date(last_day) - block * BLOCK_DAYS, lit(BLOCK_DAYS - 1))
    return (
        clipped.withColumn("block", explode(blocks))
        .withColumn("days", bit_mask(high_bit + 1) - bit_mask(low_bit))
        .drop("first_day", "last_day")
    )


def resolve_overlapping_spans(calendar: DataFrame, date_range: DateRange) -> DataFrame:
    """Return non-overlapping spans, assigning each day to the promotion listed last in the calendar.

    The later promotion takes precedence even if it has a smaller discount or no valid price.
    """
    distinct_spans = (
        build_promo_spans(calendar, date_range)
        .groupBy(*SPAN_KEY)
        .agg(
            F.max("promo_seq").alias("promo_seq"),
            max_by("discount", "promo_seq").alias("discount"),
        )
    )
    precedence_window = Window.partitionBy("sku", "block").orderBy(desc("promo_seq"))
    assigned_mask = bit_or("days").over(
        precedence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_mask = col("days").bitwiseAND(
        bitwise_not(coalesce(assigned_mask, lit(0)))
    )
    return distinct_spans.withColumn("days", remaining_mask).filter(col("days") != 0)


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    how: str,
    day: str = "week_end",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the spans of its SKU that cover its `day`. `spans` must be unique on `SPAN_KEY`.

    Pass `spread_by` (see `lookup_join`) unless `df` is unique on SKU and day.
    """
    binned = df.withColumn("block", date_block_id(col(day)))
    return lookup_join(
        binned,
        spans,
        ["sku", "block"],
        how,
        spread_by=spread_by,
        where=span_covers_day(col(day)),
    )


def attribute_promotions(
    product_weeks: DataFrame, calendar: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return the promoted SKU-weeks with the `promo_seq` and `discount` of the effective promotion."""
    effective_spans = resolve_overlapping_spans(
        calendar, date_range or get_date_range(product_weeks)
    )
    return join_spans(product_weeks, effective_spans, "inner").drop("block", "days")


def promo_interval_join(
    sales: DataFrame, calendar: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Add `promo` (0 or 1) and `discount` to every master row in `sales`, preserving the row count.

    A promotion applies to all retailers, for weeks whose end date it covers. `discount` is 0 without a
    promotion and null for a promotion without valid prices. `date_range` must cover all dates in `sales`
    and is computed if omitted.
    """
    effective_spans = resolve_overlapping_spans(
        calendar, date_range or get_date_range(sales)
    )
    is_promoted = col("promo_seq").isNotNull()
    return join_spans(
        sales, effective_spans, "left", spread_by=["customer", "row_seq"]
    ).select(
        *sales.columns,
        is_promoted.cast("int").alias("promo"),
        when(is_promoted, col("discount")).otherwise(0.0).alias("discount"),
    )
