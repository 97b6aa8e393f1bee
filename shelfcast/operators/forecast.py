"""Recursive multi-step forecasting.

History is aggregated once into a compact *state* row per series and origin (the forecast's cutoff date),
and `models.recursion` advances that state over the horizon. The feature rules differ from training:

* A lag uses the row dated exactly N weeks earlier: the first if there are duplicates, and 0 if there is none.
* A rolling mean uses the latest rows regardless of age, and allows a partial window.
* Future weeks have no promotion unless a plan is supplied (see `operators.scenarios`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    get,
    lit,
    min_by,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.dates import calendar_features, shift_weeks
from shelfcast.models.predictors import Predictor
from shelfcast.models.recursion import forecast_path
from shelfcast.operators.ordering import DateRange, get_date_range
from shelfcast.operators.promotions import promo_interval_join
from shelfcast.operators.recency import prune_history
from shelfcast.schemas import (
    FEATURE_TYPES,
    HORIZON,
    LOOKBACK,
    PROMO_LAGS,
    ROLLING_WINDOW_SIZES,
    SALES_LAGS,
    SERIES_KEY,
)

STATE_KEY = [*SERIES_KEY, "origin"]


def get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest `LOOKBACK` rows per group, with a 1-based `recency` rank.

    Spark also applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    recency_window = Window.partitionBy(*keys).orderBy(
        desc("week_end"), desc("row_seq")
    )
    return df.withColumn("recency", row_number().over(recency_window)).filter(
        col("recency") <= LOOKBACK
    )


def trailing_units(master: DataFrame, origins: Sequence[Column]) -> DataFrame:
    """Collect `recent_units` per series and origin, newest first; the first `undated_rows` entries have no date.

    The origins split the timeline into intervals. Only the latest rows of an interval can affect any origin,
    so recent history is shuffled once regardless of the number of origins.
    """
    week_end = col("week_end")
    interval_end = col("stretch")
    history = prune_history(master, origins[0]).filter(
        week_end.isNull() | (week_end <= origins[-1])
    )
    bucketed = history.withColumn(
        "stretch", coalesce(*(when(week_end <= origin, origin) for origin in origins))
    )
    sorted_rows = sort_array(
        collect_list(struct(week_end.isNull(), week_end, -col("recency"), "units")),
        asc=False,
    )
    return (
        get_latest_rows(bucketed, [*SERIES_KEY, "stretch"])
        .withColumn("origin", explode(array(*origins)))
        .filter(coalesce(interval_end, origins[-1]) <= col("origin"))
        .groupBy(*STATE_KEY)
        .agg(
            F.slice(sorted_rows, 1, LOOKBACK)["units"].alias("recent_units"),
            count_if(week_end.isNull()).alias("undated_rows"),
            count(week_end).alias("dated_rows"),
        )
        .filter(col("dated_rows") > 0)
        .drop("dated_rows")
    )


def oldest_lag_date(origin: Column) -> Column:
    """Return the earliest date needed by the lag features of the week after `origin`."""
    return shift_weeks(origin, 1 - max(SALES_LAGS))


def calendar_lags(column: str, num_weeks: int) -> Column:
    """Aggregate the first reported `column` value per week into an array, from the origin backwards; 0 if missing."""
    days_back = datediff("origin", "week_end")
    lag_values = (
        min_by(column, when(days_back == 7 * offset, col("row_seq")))
        for offset in range(num_weeks)
    )
    return array(*(coalesce(value, lit(0)) for value in lag_values))


def lag_array_aggregates() -> list[Column]:
    """Return the aggregates for a state row's two lag arrays. Input rows need promotion flags and an `origin`."""
    return [
        calendar_lags("units", max(SALES_LAGS)).alias("units_by_week"),
        calendar_lags("promo", max(PROMO_LAGS)).alias("promo_by_week"),
    ]


def series_state(
    master: DataFrame, calendar: DataFrame, origins: Sequence[Column] | None = None
) -> DataFrame:
    """Build a state row per origin for every series with a dated row by then, including short or stale series.

    `origins` are date literals in ascending order and default to the latest date in `master`. Undated rows
    count as the newest rows at the last origin only, so drop them first if that origin is also in the past.
    """
    origins = origins or [get_date_range(master).last]
    lag_range = DateRange(oldest_lag_date(origins[0]), origins[-1])
    lags = (
        promo_interval_join(
            master.filter(col("week_end").between(*lag_range)), calendar, lag_range
        )
        .withColumn("origin", explode(array(*origins)))
        .filter(col("week_end").between(oldest_lag_date(col("origin")), col("origin")))
        .groupBy(*STATE_KEY)
        .agg(*lag_array_aggregates())
    )
    return trailing_units(master, origins).join(lags, STATE_KEY, "left")


def first_step_features(state: DataFrame) -> DataFrame:
    """Compute features for the week after the origin, the only step that does not depend on earlier predictions."""

    def get_lag(array_column: str, lag: int) -> Column:
        return coalesce(get(array_column, lag - 1), lit(0))

    def trailing_mean(size: int) -> Column:
        window_units = F.slice("recent_units", 1, size)
        return aggregate(
            window_units, lit(0.0), lambda total, units: total + units
        ) / F.size(window_units)

    features = {
        **calendar_features(col("week_end")),
        **{f"rolling_{size}": trailing_mean(size) for size in ROLLING_WINDOW_SIZES},
        **{f"lag_{lag}": get_lag("units_by_week", lag) for lag in SALES_LAGS},
        **{f"promo_lag_{lag}": get_lag("promo_by_week", lag) for lag in PROMO_LAGS},
        "promo": lit(0),
        "discount": lit(0),
    }
    feature_cols = (
        features[name].cast(dtype).alias(name) for name, dtype in FEATURE_TYPES.items()
    )
    return state.withColumn("week_end", shift_weeks(col("origin"), 1)).select(
        *SERIES_KEY, "week_end", *feature_cols
    )


def explode_steps(state: DataFrame, path: Column) -> DataFrame:
    """Explode the struct array `path` into one row per element, with its `step` and `week_end`."""
    # An outer explode stops Spark from inferring a filter on the array, which would evaluate the recursion twice.
    exploded = state.select(*STATE_KEY, posexplode_outer(path).alias("place", "values"))
    step = col("place") + 1
    return exploded.select(
        *STATE_KEY,
        step.alias("step"),
        shift_weeks(col("origin"), step).alias("week_end"),
        "values.*",
    )


def forecast_weeks(
    state: DataFrame,
    predictor: Predictor,
    horizon: int = HORIZON,
    output_features: Sequence[str] = (),
) -> DataFrame:
    """Return `week_end`, the `output_features` and unrounded `predicted` units for each state row and `step`."""
    return explode_steps(state, forecast_path(predictor, horizon, output_features))


def append_forecasts(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union promotion-flagged history with the forecast; `seq` is `row_seq` for actuals and `step` for forecasts."""
    actuals = history.select(
        *SERIES_KEY,
        lit("actual").alias("source"),
        col("row_seq").alias("seq"),
        "week_end",
        col("units").cast("double"),
        "promo",
        "discount",
    )
    return actuals.union(
        forecast.select(
            *SERIES_KEY,
            lit("forecast"),
            "step",
            "week_end",
            "predicted",
            lit(0),
            lit(0.0),
        )
    )
