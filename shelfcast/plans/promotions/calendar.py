"""Load the promotion calendar, join it to the master table and audit its coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import promo_analysis
from shelfcast.operators.guards import require_empty
from shelfcast.operators.promotions import parse_promo_calendar, unreadable_dates
from shelfcast.plans.inputs import (
    read_calendar,
    read_master_and_calendar,
    read_master_with_promos,
    read_raw_calendar,
)
from shelfcast.sources.storage import new_scratch_dir
from shelfcast.sources.tables import write_table


def promo_calendar_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the calendar's dates and prices and flag unusable rows.

    Overwrites `calendar` and `unreadable_dates` (raw rows with unparseable dates) under `output_dir`.
    If `strict` is set, an unparseable date fails the job before anything is written.
    """
    output_dir = output_dir or new_scratch_dir(spark, "calendar")
    raw_calendar = read_raw_calendar(spark, data_dir)
    bad_dates = unreadable_dates(raw_calendar)
    if strict:
        require_empty(
            bad_dates.select("promo_seq", "start_date", "end_date"),
            "the calendar holds unreadable dates",
        )
    write_table(bad_dates, f"{output_dir}/unreadable_dates")
    return write_table(parse_promo_calendar(raw_calendar), f"{output_dir}/calendar")


def promo_marking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a promotion flag and discount to each master row. The last matching calendar row takes precedence.

    `promo` is 1 if `week_end` falls within a promotion whose SKU matches exactly. `discount` is the fraction off
    the regular price: 0 without a promotion, and null if the promotion's prices cannot be parsed.
    """
    return read_master_with_promos(spark, data_dir)


def super_promo_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales for weeks in which a SKU is on super promotion (priced below the promotional price).

    Returns one row per SKU and date in the master table, summed across retailers, with the number of active
    `super_promotions` and their `lowest_price`. A regular promotion listed later does not override them.
    """
    return promo_analysis.super_promotion_sales(
        *read_master_and_calendar(spark, data_dir)
    )


def promo_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping promotions so planners can check that the intended one takes precedence.

    Returns one row per pair of usable promotions for the same SKU, with their overlapping days. `hides_deeper`
    flags pairs where the later row, which overrides the earlier one, has a smaller discount or none at all.
    """
    return promo_analysis.find_overlapping_promotions(read_calendar(spark, data_dir))


def promo_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sales rows each calendar row applies to, or why it applies to none.

    `won_rows` counts the `covered_rows` not overridden by a later promotion. `outcome` is either "effective" or
    the reason the promotion has no effect: "unusable", "unknown_sku", "no_week" or "overridden".
    """
    return promo_analysis.promotion_coverage(*read_master_and_calendar(spark, data_dir))
