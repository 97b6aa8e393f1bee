"""Streaming next-week forecast, updated incrementally as master rows arrive.

Each series stores only the history it needs alongside its forecast: the latest twelve rows for the rolling
means, and the first report for each date in the lag window. Each batch is merged with this state, so late
rows are ordered correctly without rereading the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from shelfcast.functions.dates import shift_weeks
from shelfcast.models.predictors import Predictor
from shelfcast.models.recursion import forecast_path
from shelfcast.operators.feeds import filter_dated_rows
from shelfcast.operators.forecast import (
    lag_array_aggregates,
    get_latest_rows,
    oldest_lag_date,
)
from shelfcast.operators.lookups import lookup_join
from shelfcast.operators.promotions import promo_interval_join
from shelfcast.plans.inputs import read_calendar, read_model
from shelfcast.schemas import MASTER_HISTORY, SERIES_KEY, SERIES_WEEK_KEY
from shelfcast.sources.storage import checkpoint, new_scratch_dir
from shelfcast.sources.tables import stream_table
from shelfcast.streaming.runner import TriggerConfig, run_stream
from shelfcast.streaming.sinks import KeyedTable

_HISTORY_COLUMNS = ["week_end", "row_seq", "units"]
_HISTORY_ARRAY_TYPE = "array<struct<week_end date, row_seq bigint, units bigint>>"
_OUTPUT_FEATURES = ["lag_1", "rolling_12"]
_SCHEMA = (
    "customer string, sku string, week_end date, rows_seen bigint, lag_1 double, rolling_12 double, "
    f"predicted double, last_rows {_HISTORY_ARRAY_TYPE}, lag_rows {_HISTORY_ARRAY_TYPE}"
)


def _get_latest_forecasts(versions: DataFrame) -> DataFrame:
    values = struct(*versions.drop(*SERIES_KEY).columns)
    return (
        versions.groupBy(*SERIES_KEY)
        .agg(max_by(values, "rows_seen").alias("newest"))
        .select(*SERIES_KEY, "newest.*")
    )


def _union_with_state(
    batch_df: DataFrame, state_df: DataFrame, history_col: str
) -> DataFrame:
    return batch_df.select(*SERIES_KEY, *_HISTORY_COLUMNS).union(
        state_df.select(*SERIES_KEY, inline(history_col))
    )


def _get_recent_rows(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    recent_df = get_latest_rows(
        _union_with_state(batch_df, state_df, "last_rows"), SERIES_KEY
    )
    newest_first = sort_array(collect_list(struct(*_HISTORY_COLUMNS)), asc=False)
    return recent_df.groupBy(*SERIES_KEY).agg(newest_first.alias("last_rows"))


def _get_lag_rows(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the first report for each date in the lag window ending at `origin`, the series' latest date."""
    previous_df = state_df.select(
        *SERIES_KEY, shift_weeks(col("week_end"), -1), "rows_seen"
    )
    series_df = (
        batch_df.select(*SERIES_WEEK_KEY, lit(1).alias("rows_seen"))
        .union(previous_df)
        .groupBy(*SERIES_KEY)
        .agg(F.max("week_end").alias("origin"), F.sum("rows_seen").alias("rows_seen"))
    )
    return (
        lookup_join(
            _union_with_state(batch_df, state_df, "lag_rows"),
            series_df,
            SERIES_KEY,
            "inner",
            spread_by=["row_seq"],
        )
        .filter(col("week_end") >= oldest_lag_date(col("origin")))
        .groupBy(*SERIES_WEEK_KEY, "origin", "rows_seen")
        .agg(
            F.min("row_seq").alias("row_seq"), min_by("units", "row_seq").alias("units")
        )
    )


def refresh_forecasts(
    batch_df: DataFrame,
    state_df: DataFrame,
    calendar_df: DataFrame,
    predictor: Predictor,
) -> DataFrame:
    """Return updated forecast rows for the series in `batch_df`, merging its dated rows with `state_df`."""
    lags_df = (
        promo_interval_join(checkpoint(_get_lag_rows(batch_df, state_df)), calendar_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("origin").alias("origin"),
            F.max("rows_seen").alias("rows_seen"),
            collect_list(struct(*_HISTORY_COLUMNS)).alias("lag_rows"),
            *lag_array_aggregates(),
        )
    )
    return (
        lags_df.join(_get_recent_rows(batch_df, state_df), SERIES_KEY)
        .withColumns({"recent_units": col("last_rows.units"), "undated_rows": lit(0)})
        .withColumn("next_week", forecast_path(predictor, 1, _OUTPUT_FEATURES)[0])
        .withColumn("week_end", shift_weeks(col("origin"), 1))
        .select(*SERIES_WEEK_KEY, "rows_seen", "next_week.*", "last_rows", "lag_rows")
    )


def next_week_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by `stream_next_week_forecast`."""
    return KeyedTable(
        spark, f"{output_dir}/next_week", _SCHEMA, _get_latest_forecasts, SERIES_KEY
    )


def stream_next_week_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    model_path: str | None = None,
) -> DataFrame:
    """Maintain `next_week`, the forecast for the week after each series' latest report.

    Streams from `master_history`. Returns one row per series with the count of dated rows (`rows_seen`), two
    features and the `predicted` units. Late rows are ordered by date, so arrival order does not affect the result.
    """
    output_dir = output_dir or new_scratch_dir(spark, "forecast-stream")
    model = read_model(spark, data_dir, model_path)
    forecast_table = next_week_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = forecast_table.look_up(batch_df)
        calendar_df = read_calendar(batch_df.sparkSession, data_dir)
        forecast_table.add(
            refresh_forecasts(batch_df, state_df, calendar_df, model), batch_id
        )

    stream_df = filter_dated_rows(
        stream_table(spark, data_dir, MASTER_HISTORY, pace.files_per_batch)
    )
    run_stream(stream_df, process_batch, output_dir, progress_dir, pace)
    return forecast_table.read().drop("last_rows", "lag_rows")
