"""Prune history outside the feature lookback to reduce shuffle volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, first, row_number

from shelfcast.functions.dates import shift_weeks
from shelfcast.operators.lookups import fits_broadcast
from shelfcast.schemas import LOOKBACK, SALES_LAGS, SERIES_KEY
from shelfcast.sources.storage import checkpoint

# Includes a margin so that a series with a few missing weeks still has `LOOKBACK` rows in range.
_RECENT_WEEKS = LOOKBACK + 4


def prune_history(master: DataFrame, origin: Column) -> DataFrame:
    """Keep at least undated rows, rows after the date literal `origin`, and each series' last `LOOKBACK` up to it.

    Series with enough recent rows have older rows dropped during the scan; stale and sparse series are kept whole.
    If the prunable keys are too large to broadcast, pruning is skipped, as it would need the shuffle it aims to avoid.
    """
    cutoff = shift_weeks(origin, -_RECENT_WEEKS)
    recent = master.filter((col("week_end") > cutoff) & (col("week_end") <= origin))
    prunable_series = (
        recent.groupBy(*SERIES_KEY).count().filter(col("count") >= LOOKBACK)
    )
    prunable_series = checkpoint(
        prunable_series.select(
            *(col(key).alias(f"supplied_{key}") for key in SERIES_KEY)
        )
    )
    if not fits_broadcast(prunable_series):
        return master
    same_series = [col(key) == col(f"supplied_{key}") for key in SERIES_KEY]
    return master.join(
        broadcast(prunable_series),
        [*same_series, col("week_end") <= cutoff],
        "left_anti",
    )


def filter_lookback_weeks(weeks: DataFrame) -> DataFrame:
    """Keep the deduplicated weeks needed to forecast from the latest date, now or after more weeks are appended.

    Rolling means use a series' last `LOOKBACK` rows. Lags are date-based and can need older rows when off-cycle dates
    fall between weeks. A deduplicated series has at most one row per day, which bounds the window partition size.
    """
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("week_end"))
    in_rolling_range = row_number().over(recency_window) <= LOOKBACK
    in_lag_range = col("week_end") > shift_weeks(
        first("week_end").over(recency_window), -max(SALES_LAGS)
    )
    return (
        weeks.withColumn("reachable", in_rolling_range | in_lag_range)
        .filter("reachable")
        .drop("reachable")
    )
