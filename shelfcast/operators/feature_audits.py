"""Training table audits: dropped row counts and feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    inline,
    isnull,
    lit,
    min_by,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from shelfcast.functions.measures import log_target
from shelfcast.operators.features import sales_lags
from shelfcast.operators.feeds import filter_dated_rows
from shelfcast.operators.lookups import lookup_join
from shelfcast.operators.ordering import series_order
from shelfcast.operators.promotions import promo_interval_join
from shelfcast.operators.skew import SkewAwareGroups, GroupOperations
from shelfcast.schemas import FEATURES, LOOKBACK, SALES_LAGS, SERIES_KEY


def row_attrition(master: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count each retailer's master rows that are kept for training or dropped, by first applicable drop reason."""

    def add_max_lag(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.look_back(
            df, series_order(), LOOKBACK, lambda window: sales_lags(window, [LOOKBACK])
        )

    lagged = SkewAwareGroups.of(master, SERIES_KEY).apply(
        promo_interval_join(master, calendar), add_max_lag
    )
    null_checks = {
        "undated_rows": "week_end",
        "warmup_rows": f"lag_{LOOKBACK}",
        "no_discount_rows": "discount",
    }
    status = coalesce(
        *(when(isnull(column), name) for name, column in null_checks.items()),
        lit("kept_rows"),
    )
    counts = (
        count_if(col("fate") == name).alias(name)
        for name in (*null_checks, "kept_rows")
    )
    return (
        lagged.withColumn("fate", status)
        .groupBy("customer")
        .agg(count("*").alias("master_rows"), *counts)
    )


def _add_calendar_lags(df: DataFrame) -> DataFrame:
    """For each lag, add the units first reported for the date exactly that many weeks earlier, or 0 if missing."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    first_units = min_by("units", "row_seq")
    return df.withColumns(
        {
            f"by_date_{lag}": coalesce(
                first_units.over(window.rangeBetween(-7 * lag, -7 * lag)), lit(0)
            )
            for lag in SALES_LAGS
        }
    )


def _add_row_and_calendar_lags(sales: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    def add_row_lags(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.look_back(df, ["day", "row_seq"], LOOKBACK, sales_lags)

    def add_lags_single_sort(df: DataFrame) -> DataFrame:
        return _add_calendar_lags(add_row_lags(df, groups.whole))

    def add_lags_for_hot_keys(df: DataFrame) -> DataFrame:
        first_per_date = df.groupBy(*SERIES_KEY, "day").agg(
            F.min("row_seq").alias("row_seq"), min_by("units", "row_seq").alias("units")
        )
        calendar_lags = _add_calendar_lags(first_per_date).drop("row_seq", "units")
        return lookup_join(
            add_row_lags(df, groups.split),
            calendar_lags,
            [*SERIES_KEY, "day"],
            "inner",
            spread_by=["row_seq"],
        )

    return groups.route(sales, ordinary=add_lags_single_sort, hot=add_lags_for_hot_keys)


def compare_row_and_calendar_lags(master: DataFrame) -> DataFrame:
    """Compare the row lags used in training with the calendar lags used in forecasting, per retailer and lag."""
    sales = filter_dated_rows(master).select(
        *SERIES_KEY, unix_date("week_end").alias("day"), "row_seq", "units"
    )
    lagged = _add_row_and_calendar_lags(sales, SkewAwareGroups.of(master, SERIES_KEY))
    summaries = []
    for lag in SALES_LAGS:
        abs_diff = F.abs(col(f"lag_{lag}") - col(f"by_date_{lag}"))
        summaries.append(
            struct(
                lit(lag).alias("lag_size"),
                count(abs_diff).alias("compared_rows"),
                count_if(abs_diff > 0).alias("differing_rows"),
                avg(abs_diff).alias("mean_abs_difference"),
            )
        )
    per_customer = lagged.groupBy("customer").agg(array(*summaries).alias("lags"))
    return per_customer.select("customer", inline("lags")).filter(
        col("compared_rows") > 0
    )


def describe_features(df: DataFrame) -> DataFrame:
    """Compute the range, mean, standard deviation and log-target correlation for each split and feature."""
    value, target = col("value"), col("target")
    unpivoted = df.withColumn("target", log_target(col("units"))).select(
        "split", target, posexplode(array(*FEATURES)).alias("position", "value")
    )
    has_variance = F.min(value) < F.max(value)
    stddev = when(has_variance, stddev_samp(value)).when(count("*") > 1, 0.0)
    correlation = try_divide(
        covar_samp(value, target), stddev_samp(value) * stddev_samp(target)
    )
    summary = unpivoted.groupBy("split", "position").agg(
        count("*").alias("row_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
        stddev.alias("stddev_value"),
        when(has_variance & (F.min(target) < F.max(target)), correlation).alias(
            "target_correlation"
        ),
    )
    return summary.withColumn(
        "position", lit(FEATURES)[col("position")]
    ).withColumnRenamed("position", "feature")
