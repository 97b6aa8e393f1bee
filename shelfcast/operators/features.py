"""Feature engineering for model training.

Lags here are *row* offsets within a series, regardless of date. Forecasting uses calendar weeks instead
(see `operators.forecast`), and `feature_audits.compare_row_and_calendar_lags` measures the difference.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.functions.dates import calendar_features
from shelfcast.operators.ordering import DateRange, series_order
from shelfcast.operators.promotions import promo_interval_join
from shelfcast.operators.skew import SkewAwareGroups
from shelfcast.schemas import (
    FEATURES,
    LOOKBACK,
    PROMO_LAGS,
    ROLLING_WINDOW_SIZES,
    SALES_LAGS,
    SERIES_KEY,
)

ROW_COLUMNS = ["row_seq", *SERIES_KEY, "week_end", "units"]


def sales_lags(
    window: WindowSpec, lags: Iterable[int] = SALES_LAGS
) -> dict[str, Column]:
    """Return a lagged `units` column for each row offset, null where the series has insufficient history."""
    return {
        f"lag_{lag}": F.lag("units", lag).over(window).cast("double") for lag in lags
    }


def promo_lags(
    window: WindowSpec, lags: Iterable[int] = PROMO_LAGS
) -> dict[str, Column]:
    """Return a lagged promotion flag column for each row offset."""
    return {f"promo_lag_{lag}": F.lag("promo", lag).over(window) for lag in lags}


def rolling_means(sizes: Sequence[int] = ROLLING_WINDOW_SIZES) -> dict[str, Column]:
    """Return rolling means of units over the preceding rows, null where the window is incomplete.

    The means are computed from the lag columns, which is cheaper than a sliding window frame for each size.
    """
    prefix_sums = list(
        accumulate(col(f"lag_{lag}") for lag in range(1, max(sizes, default=0) + 1))
    )
    return {f"rolling_{size}": prefix_sums[size - 1] / size for size in sizes}


def add_history_features(
    sales: DataFrame,
    groups: SkewAwareGroups | None = None,
    lags: Sequence[int] = SALES_LAGS,
    sizes: Sequence[int] = ROLLING_WINDOW_SIZES,
    flag_lags: Sequence[int] = (),
) -> DataFrame:
    """Add sales lags, rolling means and promotion lags (`flag_lags`) with one shuffle and one sort.

    Pass `groups` if the group sizes can be computed from a table that is cheaper to read than `sales`.
    """
    required_lags = sorted({*lags, *range(1, max(sizes, default=0) + 1)})

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return sales_lags(window, required_lags) | promo_lags(window, flag_lags)

    lagged = (groups or SkewAwareGroups.of(sales, SERIES_KEY)).apply(
        sales,
        lambda df, group_ops: group_ops.look_back(
            df, series_order(), max([*required_lags, *flag_lags]), build_lags
        ),
    )
    return lagged.withColumns(rolling_means(sizes)).drop(
        *(f"lag_{lag}" for lag in required_lags if lag not in lags)
    )


def build_features(
    master: DataFrame, calendar: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Build the training table from master rows with complete features, with the feature columns in model order.

    Incomplete rows are dropped after lags are computed, so they still contribute to later rows. `row_seq` can be
    any sortable column. `date_range` is the master table's date range, if the caller already knows it.
    """
    with_promos = promo_interval_join(master.select(*ROW_COLUMNS), calendar, date_range)
    lagged = add_history_features(
        with_promos, SkewAwareGroups.of(master, SERIES_KEY), flag_lags=PROMO_LAGS
    )
    complete_rows = lagged.dropna(subset=["week_end", "discount", f"lag_{LOOKBACK}"])
    return complete_rows.withColumns(calendar_features(col("week_end"))).select(
        *ROW_COLUMNS, *FEATURES
    )
