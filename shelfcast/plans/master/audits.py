"""Data quality checks for master table issues that silently affect features and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import series
from shelfcast.plans.inputs import read_master_and_calendar, read_master


def duplicate_series_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate weeks in each series. Each extra row shifts the series' training lags by one.

    `distinct_units` > 1 indicates conflicting values, and `first_units` is the value used by forecast lags.
    Duplicates flagged `at_series_end` matter most because the forecast starts there.
    """
    return series.find_duplicate_weeks(read_master(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series, with the records before and after each gap and the number of missing weeks.

    Weeks reported with zero units are not gaps, nor are weeks before a series starts or after it ends.
    """
    return series.find_reporting_gaps(read_master(spark, data_dir))


def weekly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to consecutive Sundays, so a one-row lag is always a one-week lag.

    Each record is aligned to the Sunday on or after its date, keeping the last to arrive for each Sunday. Missing
    Sundays within a series' date range get 0 units and are flagged `is_filled`. Rows with a null date are dropped.
    """
    return series.resample_weekly(read_master(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series to identify those that are too short, too sparse or stale.

    `zero_share` is the fraction of rows with no sales, and `weeks_stale` is how far the series trails the master
    table's latest date. `long_enough` flags series with the 13 dated rows needed to produce one training row.
    """
    return series.describe_series(read_master(spark, data_dir))


def series_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows at the latest date of each series.

    `tied_rows` > 1 means that week was reported more than once. Series with only null dates are excluded.
    """
    return series.get_latest_rows(read_master(spark, data_dir))


def week_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which weekdays each retailer's weeks end on, since forecast lags match only one weekday.

    Returns one row per retailer and `weekday` (Monday is 0), with its volume and share of the retailer's dated
    rows. `on_grid` flags the weekday of the master table's latest date. Forecast lags treat rows on any other
    weekday as zero sales.
    """
    return series.check_weekday_alignment(read_master(spark, data_dir))


def sku_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with multiple spellings across the master table and the calendar, and pick the canonical one.

    Returns one row per variant that shares its `normal_sku` with another. Normalization ignores padding, case,
    leading zeros and a trailing ".0". `main_sku` is the variant with the most master rows.
    """
    return series.find_spelling_variants(*read_master_and_calendar(spark, data_dir))
