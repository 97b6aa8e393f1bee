"""Profile each series in the master table: duplicates, gaps, staleness and misspelled keys.

Series too large for a single task are aggregated to one row per date before any window function is applied,
which bounds the window partition size by the number of calendar dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    rank,
    sequence,
    struct,
    weekday,
    when,
)

from shelfcast.functions.cells import normal_sku
from shelfcast.functions.dates import week_ending_sunday, shift_weeks, weeks_between
from shelfcast.operators.features import ROW_COLUMNS
from shelfcast.operators.feeds import filter_dated_rows
from shelfcast.operators.lookups import lookup_join
from shelfcast.operators.ordering import get_date_range
from shelfcast.operators.skew import SkewAwareGroups
from shelfcast.schemas import LOOKBACK, SERIES_KEY, SERIES_WEEK_KEY
from shelfcast.sources.storage import checkpoint


def _series() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY)


def _latest_report_aggs() -> list[Column]:
    return [
        max_by("units", "row_seq").alias("units"),
        F.max("row_seq").alias("row_seq"),
    ]


def find_duplicate_weeks(master: DataFrame) -> DataFrame:
    """Return the duplicate weeks in each series, with the first and last reported units."""
    week_end = col("week_end")
    latest_first_window = _series().orderBy(desc("week_end"))
    at_series_end = (rank().over(latest_first_window) == 1).alias("at_series_end")
    aggs = [
        count("*").alias("row_count"),
        count_distinct("units").alias("distinct_units"),
        min_by("units", "row_seq").alias("first_units"),
        max_by("units", "row_seq").alias("last_units"),
    ]

    def filter_first(df: DataFrame) -> DataFrame:
        is_duplicate = (week_end == lag(week_end).over(latest_first_window)) | (
            week_end == lead(week_end).over(latest_first_window)
        )
        duplicates = df.select(
            "*", at_series_end, is_duplicate.alias("has_twin")
        ).filter("has_twin")
        return duplicates.groupBy(*SERIES_WEEK_KEY).agg(
            *aggs, bool_or("at_series_end").alias("at_series_end")
        )

    def aggregate_first(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*SERIES_WEEK_KEY)
            .agg(*aggs)
            .select("*", at_series_end)
            .filter(col("row_count") > 1)
        )

    return SkewAwareGroups.of(master, SERIES_KEY).route(
        filter_dated_rows(master), ordinary=filter_first, hot=aggregate_first
    )


def find_reporting_gaps(master: DataFrame) -> DataFrame:
    """Return each gap of one or more full weeks between consecutive reports of a series."""
    dates = SkewAwareGroups.of(master, SERIES_KEY).shrink(
        filter_dated_rows(master).select(*SERIES_WEEK_KEY), lambda df: df.distinct()
    )
    next_week_end = lead("week_end").over(_series().orderBy("week_end"))
    return (
        dates.select(
            *SERIES_KEY,
            col("week_end").alias("last_before"),
            next_week_end.alias("first_after"),
        )
        .withColumn(
            "missing_weeks", weeks_between(col("last_before"), col("first_after")) - 1
        )
        .filter(col("missing_weeks") > 0)
    )


def resample_weekly(master: DataFrame) -> DataFrame:
    """Resample each series to one row per Sunday in its date range, keeping the latest report and zero-filling gaps.

    Each report is exploded into the weeks before the next report, so it is dropped if both fall in the same week.
    """
    aligned = (
        filter_dated_rows(master)
        .select(*ROW_COLUMNS)
        .withColumn("week_end", week_ending_sunday(col("week_end")))
    )
    reports = SkewAwareGroups.of(master, SERIES_KEY).shrink(
        aligned, lambda df: df.groupBy(*SERIES_WEEK_KEY).agg(*_latest_report_aggs())
    )
    next_week_end = lead("week_end").over(_series().orderBy("week_end", "row_seq"))
    weeks_covered = col("weeks_covered")
    week_offset = col("ahead")
    return (
        reports.withColumn(
            "weeks_covered",
            coalesce(weeks_between(col("week_end"), next_week_end), lit(1)),
        )
        .filter(weeks_covered > 0)
        .withColumn("ahead", explode(sequence(lit(0), weeks_covered - 1)))
        .select(
            *SERIES_KEY,
            shift_weeks(col("week_end"), week_offset).alias("week_end"),
            when(week_offset == 0, col("units")).otherwise(0).alias("units"),
            (week_offset > 0).alias("is_filled"),
        )
    )


def describe_series(master: DataFrame) -> DataFrame:
    """Summarize each series: its size, date range, staleness and whether it has enough history for training."""
    return master.groupBy(*SERIES_KEY).agg(
        count("*").alias("row_count"),
        count_if(isnull("week_end")).alias("undated_rows"),
        F.sum("units").alias("total_units"),
        (count_if(col("units") == 0) / count("*")).alias("zero_share"),
        F.min("week_end").alias("first_week_end"),
        F.max("week_end").alias("last_week_end"),
        weeks_between(F.max("week_end"), get_date_range(master).last).alias(
            "weeks_stale"
        ),
        (count("week_end") > LOOKBACK).alias("long_enough"),
    )


def get_latest_rows(master: DataFrame) -> DataFrame:
    """Return all rows at each series' latest date, with the number of tied rows."""

    def filter_by_rank(df: DataFrame) -> DataFrame:
        ranked = df.withColumn("rank", rank().over(_series().orderBy(desc("week_end"))))
        return ranked.filter("rank = 1").select(
            *ROW_COLUMNS, count("*").over(_series()).alias("tied_rows")
        )

    def filter_by_join(df: DataFrame) -> DataFrame:
        week_counts = df.groupBy(*SERIES_WEEK_KEY).count()
        latest_weeks = week_counts.groupBy(*SERIES_KEY).agg(
            F.max("week_end").alias("week_end"),
            max_by("count", "week_end").alias("tied_rows"),
        )
        # Safe to broadcast: there is one row per hot key, and the number of hot keys is capped.
        return df.join(broadcast(latest_weeks), SERIES_WEEK_KEY)

    return SkewAwareGroups.of(master, SERIES_KEY).route(
        filter_dated_rows(master).select(*ROW_COLUMNS),
        ordinary=filter_by_rank,
        hot=filter_by_join,
    )


def check_weekday_alignment(master: DataFrame) -> DataFrame:
    """Summarize the weekdays on which each retailer's weeks end, and flag the one that matches the forecast's."""
    weekday_stats = (
        filter_dated_rows(master)
        .groupBy("customer", weekday("week_end").alias("weekday"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("sku").alias("sku_count"),
            F.sum("units").alias("units"),
        )
    )
    return weekday_stats.withColumns(
        {
            "row_share": col("row_count")
            / F.sum("row_count").over(Window.partitionBy("customer")),
            "on_grid": col("weekday") == weekday(get_date_range(master).last),
        }
    )


def find_spelling_variants(master: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return SKU spellings that normalize to the same code, each with its group's most frequent spelling."""
    occurrences = master.select("sku", lit(True).alias("sold")).union(
        calendar.select("sku", lit(False))
    )
    counts = checkpoint(
        occurrences.groupBy("sku").agg(
            count_if("sold").alias("master_rows"),
            count_if(~col("sold")).alias("promo_rows"),
        )
    )
    spellings = counts.withColumn("normal_sku", normal_sku(col("sku")))
    most_frequent = F.min(struct(-col("master_rows"), "sku"))["sku"]
    variant_groups = (
        spellings.groupBy("normal_sku")
        .agg(
            count_if(col("normal_sku") != "").alias("spellings"),
            most_frequent.alias("main_sku"),
        )
        .filter(col("spellings") > 1)
    )
    variants = lookup_join(
        spellings, variant_groups, ["normal_sku"], "inner", spread_by=["sku"]
    )
    return variants.select("sku", "normal_sku", "master_rows", "promo_rows", "main_sku")
