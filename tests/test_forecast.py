"""Tests for the recursive forecast, forecast report and forecast archive."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, raise_error, when

from shelfcast.functions.dates import date_literal, week_labels
from shelfcast.models.predictors import from_log_model, recent_momentum
from shelfcast.operators.forecast import forecast_weeks, series_state
from shelfcast.plans.forecasting.reports import forecast_report, publish_report
from shelfcast.plans.forecasting.tracking import (
    ForecastArchive,
    forecast_archive_revisions,
)
from shelfcast.schemas import FEATURES
from tests.tables import (
    make_calendar_df,
    write_input_tables,
    make_master_df,
    read_csv_folder,
    values,
    week,
)


@pytest.fixture
def history(spark):
    master_df = make_master_df(
        spark,
        [("X", week(0), 4), ("X", week(1), 8), ("X", week(2), 12), ("Y", week(0), 5)],
    )
    return master_df, make_calendar_df(spark, [("X", week(2), week(5), 100, 80)])


def test_forecast_feeds_back_unrounded_predictions_and_ignores_future_promotions(
    history,
):
    feature_cols = ["lag_1", "rolling_2", "promo_lag_1"]
    forecast_df = forecast_weeks(
        series_state(*history), recent_momentum, 3, feature_cols
    )
    assert values(forecast_df, "sku", "week_end", *feature_cols, "predicted") == [
        ("X", week(3), 12, 10, 1, 13),
        ("X", week(4), 13, 12.5, 0, 12.75),
        ("X", week(5), 12.75, 12.875, 0, 12.8125),
        ("Y", week(3), 0, 5, 0, 2.5),
        ("Y", week(4), 2.5, 3.75, 0, 3.125),
        ("Y", week(5), 3.125, 2.8125, 0, 2.96875),
    ]


def test_report_rounds_before_summing(history, tmp_path):
    publish_report(*history, recent_momentum, str(tmp_path), horizon=3)
    assert read_csv_folder(tmp_path) == (
        ["customer", "sku", "01-25-25", "02-01-25", "02-08-25", "total_forecast"],
        [["shop", "Y", "2", "3", "3", "8"], ["shop", "X", "13", "13", "13", "39"]],
    )


def test_report_does_not_clip_negative_predictions(history, tmp_path):
    report_df = publish_report(
        *history, lambda features: -0.6, str(tmp_path), horizon=2
    )
    assert (
        values(report_df, "week_01", "week_02", "total_forecast") == [(-1, -1, -2)] * 2
    )


def test_duplicate_last_week_is_not_double_counted(spark, tmp_path):
    master_df = make_master_df(spark, [("X", week(2), 4), ("X", week(2), 8)])
    report_df = publish_report(
        master_df, make_calendar_df(spark), recent_momentum, str(tmp_path), horizon=1
    )
    assert values(report_df, "week_01", "total_forecast") == [(5, 5)]


def test_external_model_receives_features_in_order(history):
    lag_2_index = FEATURES.index("lag_2")
    predictor = from_log_model(lambda matrix: np.log1p(matrix[:, lag_2_index]))
    forecast_df = forecast_weeks(series_state(*history), predictor, 3).filter(
        "sku = 'X'"
    )
    assert [
        units for (units,) in values(forecast_df, "predicted", by="step")
    ] == pytest.approx([8, 12, 8])


def test_csv_report_matches_returned_dataframe_and_overwrites_previous_run(
    spark, configure, odd_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    forecast_report(spark, odd_dir, str(tmp_path), horizon=2)
    report_df = forecast_report(spark, odd_dir, str(tmp_path)).orderBy("sort_position")
    header, records = read_csv_folder(tmp_path / "report")
    assert len(list((tmp_path / "report").glob("*.csv"))) > 1
    assert header == [
        "customer",
        "sku",
        *week_labels(report_df.first().first_week_end, 12),
        "total_forecast",
    ]
    assert records == [
        list(map(str, row))
        for row in report_df.drop("first_week_end", "sort_position").collect()
    ]


def test_archive_overwrites_each_origin_atomically(spark, history, tmp_path):
    def run_forecast(origin, predictor):
        return forecast_weeks(
            series_state(*history, [date_literal(origin)]), predictor, 2
        )

    archive = ForecastArchive(spark, str(tmp_path))
    for origin, units in ((week(1), 1), (week(2), 2), (week(2), 3)):
        archive.publish(run_forecast(origin, lambda features, units=units: units))
    failing_prediction = when(col("step") == 1, 9.0).otherwise(raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        archive.publish(
            run_forecast(week(2), recent_momentum).withColumn(
                "predicted", failing_prediction
            )
        )
    runs_df = archive.read().groupBy("origin", "units").count()
    assert values(runs_df, "origin", "units", "count") == [
        (week(1), 1, 4),
        (week(2), 3, 4),
    ]


def test_revisions_compare_against_previously_archived_run(spark, tmp_path):
    for weeks, level in ((1, 5), (2, 8)):
        history_rows = [
            (number, "shop", "X", week(number), 1) for number in range(weeks)
        ]
        model_rows = [(1, [{"leaf_value": np.log1p(level)}])]
        data_dir = write_input_tables(
            tmp_path / f"in{weeks}", master_history=history_rows, saved_model=model_rows
        )
        revisions_df = forecast_archive_revisions(
            spark, data_dir, str(tmp_path / "out"), horizon=2
        )
    assert values(
        revisions_df, "week_end", "previous_units", "current_units", "revision_units"
    ) == [
        (week(1), 5, None, None),
        (week(2), 5, 8, 3),
        (week(3), None, 8, None),
    ]
