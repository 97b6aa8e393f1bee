"""Audits of feed cleaning and of details not retained in the master table. All take accepted feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from shelfcast.functions.cells import coerce_numeric, parse_number
from shelfcast.functions.dates import is_late_arrival, weeks_between
from shelfcast.functions.measures import sum_where
from shelfcast.operators.feeds import filter_dated_rows, sum_channels
from shelfcast.operators.ordering import get_date_range
from shelfcast.schemas import TWO_CHANNEL
from shelfcast.sources.storage import checkpoint


def reconcile_units(accepted: DataFrame) -> DataFrame:
    """Reconcile each retailer's reported units with the units in the master table."""
    net_units = col("net")
    unparseable_count = sum_channels(
        lambda column: parse_number(column).isNull().cast("int")
    )
    return (
        accepted.withColumn("net", sum_channels())
        .groupBy("customer")
        .agg(
            count("*").alias("row_count"),
            F.sum(unparseable_count).alias("zeroed_cells"),
            count_if(net_units < 0).alias("negative_rows"),
            sum_where(net_units < 0, -net_units).alias("returned_units"),
            sum_where(net_units > 0, net_units).alias("positive_units"),
            sum_where(net_units > 0, net_units - col("units")).alias("truncated_units"),
            F.sum("units").alias("master_units"),
        )
    )


def delivery_status(accepted: DataFrame, registry: DataFrame) -> DataFrame:
    """Report each registered retailer's data volume, late arrivals and weeks behind the most up-to-date retailer."""
    delivery_stats = checkpoint(
        filter_dated_rows(accepted)
        .groupBy("customer")
        .agg(
            count("*").alias("row_count"),
            count_distinct("week_end").alias("reported_weeks"),
            count_if(is_late_arrival(col("received_at"), col("week_end"))).alias(
                "late_rows"
            ),
            F.max("week_end").alias("last_week_end"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    latest_week_end = get_date_range(delivery_stats, "last_week_end").last
    return (
        registry.select("customer")
        .join(delivery_stats, "customer", "left")
        .fillna(0, ["row_count", "reported_weeks", "late_rows"])
        .withColumn(
            "weeks_behind", weeks_between(col("last_week_end"), latest_week_end)
        )
    )


def channel_shares(accepted: DataFrame) -> DataFrame:
    """Sum monthly retail and direct units for two-channel retailers, net of returns and keeping fractional units."""
    channel_sums = (
        F.round(F.sum(coerce_numeric(col(c))), 6).alias(c)
        for c in TWO_CHANNEL.unit_columns
    )
    total_units = col("retail_units") + col("direct_units")
    return (
        filter_dated_rows(accepted)
        .filter(col("layout") == TWO_CHANNEL.name)
        .groupBy("customer", "year", "month")
        .agg(count("*").alias("row_count"), *channel_sums)
        .withColumn(
            "direct_share", when(total_units > 0, col("direct_units") / total_units)
        )
    )
