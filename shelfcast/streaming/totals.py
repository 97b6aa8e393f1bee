"""Running sales totals over the streaming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.functions.dates import is_late_arrival, week_ending_sunday
from shelfcast.operators.promo_analysis import aggregate_product_weeks
from shelfcast.operators.promotions import attribute_promotions
from shelfcast.plans.inputs import read_calendar
from shelfcast.sources.storage import checkpoint, new_scratch_dir
from shelfcast.streaming.ingest import clean_feed_batch, read_feed_stream
from shelfcast.streaming.runner import TriggerConfig, run_stream
from shelfcast.streaming.sinks import IncrementalTable

_SALES_SCHEMA = "row_count bigint, units bigint"
_WEEKLY_TOTALS_SCHEMA = f"sku string, week_end date, {_SALES_SCHEMA}, late_rows bigint, last_received_at timestamp"
_PROMOTION_SALES_SCHEMA = f"promo_seq bigint, sku string, discount double, {_SALES_SCHEMA}, first_week_end date, last_week_end date"


def _merge_weekly_totals(parts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("row_count", "units", "late_rows"))
    return parts.groupBy("sku", "week_end").agg(
        *sums, F.max("last_received_at").alias("last_received_at")
    )


def weekly_totals_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the table maintained by `stream_weekly_totals`."""
    return IncrementalTable(
        spark,
        f"{output_dir}/weekly_totals",
        _WEEKLY_TOTALS_SCHEMA,
        _merge_weekly_totals,
    )


def stream_weekly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain `weekly_totals` for each product across all retailers, including late-arriving rows.

    Returns one row per SKU and week ending Sunday. Repeated reports are summed, as in the master. `late_rows`
    counts the rows received more than a week after that Sunday.
    """
    output_dir = output_dir or new_scratch_dir(spark, "totals-stream")
    totals_table = weekly_totals_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        week_end = week_ending_sunday(col("week_end"))
        sales_df = clean_feed_batch(batch_df, data_dir).select(
            "sku",
            week_end.alias("week_end"),
            lit(1).alias("row_count"),
            "units",
            is_late_arrival(col("received_at"), week_end)
            .cast("int")
            .alias("late_rows"),
            col("received_at").alias("last_received_at"),
        )
        totals_table.add(_merge_weekly_totals(sales_df), batch_id)

    run_stream(
        read_feed_stream(spark, data_dir, pace),
        process_batch,
        output_dir,
        progress_dir,
        pace,
    )
    return totals_table.read()


def _merge_promotion_sales(parts: DataFrame) -> DataFrame:
    return parts.groupBy("promo_seq", "sku", "discount").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("units").alias("units"),
        F.min("first_week_end").alias("first_week_end"),
        F.max("last_week_end").alias("last_week_end"),
    )


def promotion_sales_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the table maintained by `stream_promo_tracking`."""
    return IncrementalTable(
        spark,
        f"{output_dir}/promotion_sales",
        _PROMOTION_SALES_SCHEMA,
        _merge_promotion_sales,
    )


def stream_promo_tracking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain `promotion_sales`, the cumulative sales for each promotion.

    Each row is attributed to at most one promotion: the last calendar entry that covers it. A promotion appears
    once it has a matching row, along with the dates of its earliest and latest rows.
    """
    output_dir = output_dir or new_scratch_dir(spark, "promotion-stream")
    sales_table = promotion_sales_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weeks_df = checkpoint(
            aggregate_product_weeks(clean_feed_batch(batch_df, data_dir))
        )
        attributed_df = attribute_promotions(
            weeks_df, read_calendar(batch_df.sparkSession, data_dir)
        )
        date_range_cols = dict.fromkeys(
            ("first_week_end", "last_week_end"), col("week_end")
        )
        sales_table.add(
            _merge_promotion_sales(attributed_df.withColumns(date_range_cols)), batch_id
        )

    run_stream(
        read_feed_stream(spark, data_dir, pace),
        process_batch,
        output_dir,
        progress_dir,
        pace,
    )
    return sales_table.read()
