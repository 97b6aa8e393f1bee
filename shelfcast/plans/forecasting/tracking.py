"""Track forecast accuracy over time and revisions between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.dates import shift_weeks
from shelfcast.operators.backtest import (
    errors_by_step,
    grade_forecast,
    past_origins,
    replay,
)
from shelfcast.operators.forecast import forecast_weeks, series_state
from shelfcast.operators.ordering import get_date_range
from shelfcast.operators.report import compare_runs, round_forecast
from shelfcast.plans.inputs import (
    read_valid_feed_rows,
    read_master_and_calendar,
    read_model,
)
from shelfcast.schemas import HORIZON, SERIES_WEEK_KEY
from shelfcast.sources.storage import new_scratch_dir
from shelfcast.sources.versioned import PeriodPartitionedTable


class ForecastArchive:
    """Archive of published forecasts, rounded to whole units and keyed by origin, series and week."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "origin date, customer string, sku string, week_end date, units bigint"
        self._table = PeriodPartitionedTable(spark, path, schema, col("origin"))

    def publish(self, forecast: DataFrame) -> None:
        """Write a forecast run atomically, overwriting any existing run with the same origin."""
        self._table.replace(
            round_forecast(forecast).select("origin", *SERIES_WEEK_KEY, "units")
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def run_from(self, origin: Column) -> DataFrame:
        """Return the forecast run for `origin`, scanning only its partition."""
        origin_df = self._table.spark.range(1, numPartitions=1).select(
            origin.alias("origin")
        )
        return self._table.read(self._table.periods_of(origin_df))


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    replays: int = 3,
    horizon: int = HORIZON,
) -> DataFrame:
    """Backtest the forecast from past origins to measure how the error grows with each step ahead.

    The origins are 1 to `replays` horizons before the latest date in the master table, and each forecast uses
    only the history up to its origin. Returns one row of error metrics per `origin` and `step`, computed over
    `compared_rows`, the forecasts that have a matching actual in the master table.
    """
    model = read_model(spark, data_dir, model_path)
    master, calendar = read_master_and_calendar(spark, data_dir)
    origins = past_origins(get_date_range(master).last, replays, horizon)
    return errors_by_step(
        replay(master, calendar, model, origins, horizon), origins, horizon
    )


def forecast_vs_actuals(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Evaluate the forecast built from the master table against actuals from later feeds.

    Returns one row per retailer and `step`. Rounded forecasts are joined to the latest record for their week,
    and unmatched forecasts are excluded from all sums. `weighted_error` is `abs_error` divided by `actual_units`.
    """
    model = read_model(spark, data_dir, model_path)
    master, calendar = read_master_and_calendar(spark, data_dir)
    origin = get_date_range(master).last
    forecast = forecast_weeks(series_state(master, calendar, [origin]), model, horizon)
    in_horizon = col("week_end").between(
        shift_weeks(origin, 1), shift_weeks(origin, horizon)
    )
    return grade_forecast(
        forecast, read_valid_feed_rows(spark, data_dir).filter(in_horizon)
    )


def forecast_archive_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Archive this week's forecast and compare it with last week's.

    Runs are stored in `archive` under `output_dir`. If last week's run is missing, it is backfilled from the
    history up to its origin. Returns one row per series and week in either run, with both forecasts and, where
    both exist, `revision_units`.
    """
    archive = ForecastArchive(
        spark, f"{output_dir or new_scratch_dir(spark, 'archive')}/archive"
    )
    model = read_model(spark, data_dir, model_path)
    master, calendar = read_master_and_calendar(spark, data_dir)
    current_origin = get_date_range(master).last
    previous_origin = shift_weeks(current_origin, -1)
    origins = (
        [previous_origin, current_origin]
        if archive.run_from(previous_origin).isEmpty()
        else [current_origin]
    )
    archive.publish(
        forecast_weeks(series_state(master, calendar, origins), model, horizon)
    )
    return compare_runs(
        archive.run_from(previous_origin), archive.run_from(current_origin)
    )
