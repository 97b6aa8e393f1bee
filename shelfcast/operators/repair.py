"""Repair the data quality issues that `operators.series` detects in the master table, with an audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, struct, when

from shelfcast.functions.dates import week_ending_sunday
from shelfcast.operators.lookups import lookup_join
from shelfcast.operators.ordering import DateRange
from shelfcast.operators.promotions import promo_interval_join
from shelfcast.schemas import SERIES_KEY


def canonicalize_skus(df: DataFrame, variants: DataFrame, row_key: str) -> DataFrame:
    """Replace each SKU with its canonical spelling from `find_spelling_variants`, flagging changes in `respelt`."""
    joined = lookup_join(
        df, variants.select("sku", "main_sku"), ["sku"], "left", spread_by=[row_key]
    )
    updates = {
        "respelt": col("sku") != col("main_sku"),
        "sku": coalesce("main_sku", "sku"),
    }
    return joined.withColumns(updates).drop("main_sku")


def align_and_deduplicate_weeks(canonicalized: DataFrame) -> DataFrame:
    """Align dates to the week-ending Sunday and deduplicate by series and week. Undated rows are all kept.

    The last record for a week supplies `units` and `reported_week_end`. Audit counts summarize the source rows.
    """
    day = col("day")
    sunday = week_ending_sunday(day)
    undated_key = when(day.isNull(), col("row_seq")).alias("loose_row")
    grouped = canonicalized.withColumnRenamed("week_end", "day").groupBy(
        *SERIES_KEY, sunday.alias("week_end"), undated_key
    )
    return grouped.agg(
        max_by("units", "row_seq").alias("units"),
        F.max("row_seq").alias("row_seq"),
        count("*").alias("source_rows"),
        count_if("respelt").alias("respelt_rows"),
        count_if(day != sunday).alias("moved_rows"),
        max_by(day, "row_seq").alias("reported_week_end"),
    ).drop("loose_row")


def add_promo_change(
    weeks: DataFrame, calendar: DataFrame, date_range: DateRange
) -> DataFrame:
    """Add `promo_change`: how the promotion on `week_end` differs from that on `reported_week_end`, null if equal."""
    as_reported = weeks.withColumns(
        {"sunday": col("week_end"), "week_end": col("reported_week_end")}
    )
    before = promo_interval_join(as_reported, calendar, date_range)
    aligned = before.withColumns(
        {"week_end": col("sunday"), "was": struct("promo", "discount")}
    )
    change = (
        when(col("promo") > col("was.promo"), "gained")
        .when(col("promo") < col("was.promo"), "lost")
        .when(~col("discount").eqNullSafe(col("was.discount")), "other_discount")
    )
    after = promo_interval_join(aligned.drop("promo", "discount"), calendar, date_range)
    return after.select(*weeks.columns, change.alias("promo_change"))
