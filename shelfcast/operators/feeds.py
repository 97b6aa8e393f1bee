"""Normalize retailer feeds with different schemas into master table rows.

Cleaning is row-level. The only join is the retailer lookup, so the feeds are not shuffled
as long as the registry is small enough to broadcast.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, date_add, lit, when

from shelfcast.functions.cells import coerce_numeric, is_blank, is_filled, parse_dates
from shelfcast.functions.dates import master_calendar_columns
from shelfcast.functions.measures import clamp_negative_units
from shelfcast.operators.lookups import lookup_join
from shelfcast.schemas import LAYOUTS, UNIT_COLUMNS, WEEK_END, FeedLayout

MASTER_COLUMNS = [
    "customer",
    "sku",
    "week_end",
    "units",
    "fw",
    "month",
    "quarter",
    "year",
]
ROW_KEY = ["layout", "row_seq"]


def by_layout(build_expr: Callable[[FeedLayout], Column]) -> Column:
    """Build a CASE expression that applies `build_expr` for each row's layout, defaulting to `WEEK_END`."""
    case_expr = build_expr(WEEK_END)
    for layout in LAYOUTS:
        if layout is not WEEK_END:
            case_expr = when(
                col("layout") == layout.name, build_expr(layout)
            ).otherwise(case_expr)
    return case_expr


def sum_channels(parse_value: Callable[[Column], Column] = coerce_numeric) -> Column:
    """Sum a row's unit columns, one per sales channel, after applying `parse_value` to each."""
    return by_layout(
        lambda layout: reduce(
            operator.add, map(parse_value, map(col, layout.unit_columns))
        )
    )


def derive_week_end(reported_date: Column) -> Column:
    """Convert a row's reported date to the last day of its reporting week."""
    return date_add(
        reported_date, by_layout(lambda layout: lit(layout.days_to_week_end))
    )


def conform_feed(raw: DataFrame, layout: FeedLayout) -> DataFrame:
    """Add `layout` and any missing unit columns to a raw feed, and rename its date column to `date_text`."""
    missing_columns = (
        lit(None).cast("string").alias(name)
        for name in UNIT_COLUMNS
        if name not in raw.columns
    )
    with_layout = raw.select(lit(layout.name).alias("layout"), "*", *missing_columns)
    return with_layout.withColumnRenamed(layout.date_column, "date_text")


def union_feeds(feeds: Iterable[DataFrame]) -> DataFrame:
    """Union conformed feeds by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds)


def _has_invalid_date() -> Column:
    return col("week_end").isNull() & is_filled(col("date_text"))


def validate_rows(df: DataFrame, reported_date: Column) -> DataFrame:
    """Add `week_end`, `units` and a rejection `reason` (null if valid). `df` must have a `customer` column.

    Channels are summed before negative units are clamped to zero and fractions are truncated. Rows with a
    missing date are accepted; rows with an unparseable date are rejected.
    """
    sku = col("sku")
    reason = (
        when(col("customer").isNull(), "unregistered_feed")
        .when(sku.isNull(), "null_sku")
        .when(is_blank(sku), "blank_sku")
        .when(_has_invalid_date(), "bad_date")
    )
    units = clamp_negative_units(sum_channels()).cast("long")
    return df.withColumns(
        {"week_end": derive_week_end(reported_date), "units": units}
    ).withColumn("reason", reason)


def parse_date_text(df: DataFrame) -> Column:
    """Parse `date_text`, using the retailer's `date_formats` from the registry if available."""
    return parse_dates(
        col("date_text"), col("date_formats") if "date_formats" in df.columns else None
    )


def validate_feeds(feeds: DataFrame, registry: DataFrame) -> DataFrame:
    """Look up the retailer for each row of the unioned feeds, then validate the rows."""
    with_customer = lookup_join(
        feeds,
        registry.drop("layout", "folder"),
        ["feed_id"],
        "left",
        spread_by=["row_seq"],
    )
    return validate_rows(with_customer, parse_date_text(with_customer)).drop(
        "date_formats"
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return rows that passed validation, with the master table's calendar columns. SKUs are not normalized."""
    accepted = validated.filter(col("reason").isNull()).drop("reason")
    return accepted.withColumns(master_calendar_columns(col("week_end")))


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rows that failed validation, with their raw values and rejection reason."""
    return validated.filter(col("reason").isNotNull()).drop("week_end", "units")


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Return rows with a non-null `week_end`."""
    return df.filter(col("week_end").isNotNull())


def null_profile(df: DataFrame) -> DataFrame:
    """Count nulls in a single pass, returning one row per column of `df`."""
    null_counts = (count_if(col(name).isNull()).alias(name) for name in df.columns)
    counts = df.agg(count("*").alias("row_count"), *null_counts)
    unpivoted = counts.unpivot("row_count", df.columns, "column_name", "null_count")
    return unpivoted.select("column_name", "null_count", "row_count")


def profile_merged_feeds(validated: DataFrame) -> DataFrame:
    """Count nulls in the master table's columns before rows with a blank SKU are filtered out."""
    merged = validated.filter(
        col("customer").isNotNull() & col("sku").isNotNull() & ~_has_invalid_date()
    )
    return null_profile(
        merged.withColumns(master_calendar_columns(col("week_end"))).select(
            *MASTER_COLUMNS
        )
    )
