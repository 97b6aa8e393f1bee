"""Tests for training features and time-based splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfcast.operators.features import add_history_features, build_features
from shelfcast.operators.forecast import first_step_features, series_state
from shelfcast.operators.splits import assign_folds, holdout_features, split_by_time
from shelfcast.plans.inputs import read_training
from shelfcast.schemas import FEATURES
from tests.compare import assert_same_rows
from tests.tables import make_calendar_df, make_master_df, values, week

ROWS_WITH_GAP = [("X", week(0), 10), ("X", week(1), 20), ("X", week(3), 40)]
CHECKED_FEATURES = [
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_4",
    "rolling_2",
    "rolling_3",
    "rolling_12",
]


def make_linear_series(sku, weeks):
    return [(sku, week(number), number) for number in range(1, weeks + 1)]


def test_training_features_lag_by_row_and_require_full_windows(spark):
    lagged_df = add_history_features(make_master_df(spark, ROWS_WITH_GAP))
    assert values(lagged_df, *CHECKED_FEATURES, by="week_end")[-1] == (
        20,
        10,
        None,
        None,
        15,
        None,
        None,
    )


def test_forecast_features_lag_by_week_and_allow_partial_windows(spark):
    features_df = first_step_features(
        series_state(make_master_df(spark, ROWS_WITH_GAP), make_calendar_df(spark))
    )
    assert values(features_df, "week_end", *CHECKED_FEATURES) == [
        (week(4), 40, 0, 20, 10, 30, 70 / 3, 70 / 3)
    ]


def test_lags_and_window_sizes_are_configurable(spark):
    lagged_df = add_history_features(
        make_master_df(spark, make_linear_series("X", 53)), lags=[52], sizes=[5]
    )
    assert lagged_df.columns[5:] == ["lag_52", "rolling_5"]
    assert values(lagged_df, "lag_52", "rolling_5", by="week_end")[-2:] == [
        (None, 49),
        (1, 50),
    ]


def test_units_only_affect_features_of_later_rows_in_same_series(spark):
    def collect_features(rows):
        features_df = build_features(
            make_master_df(spark, rows), make_calendar_df(spark)
        )
        return set(values(features_df, "sku", "week_end", *FEATURES))

    rows = make_linear_series("X", 30) + make_linear_series("Y", 30)
    modified_rows = [
        (sku, day, 999 if (sku, day) == ("X", week(15)) else units)
        for sku, day, units in rows
    ]
    changed_keys = {
        row[:2] for row in collect_features(rows) ^ collect_features(modified_rows)
    }
    assert changed_keys == {("X", week(number)) for number in range(16, 28)}


def test_null_discount_row_is_dropped_but_still_used_for_lags(spark):
    calendar_df = make_calendar_df(spark, [("X", week(13), week(13), None, 5)])
    training_df = build_features(
        make_master_df(spark, make_linear_series("X", 14)), calendar_df
    )
    assert values(training_df, "week_end", "lag_1", "promo_lag_1") == [
        (week(14), 13, 1)
    ]


def test_split_holds_out_last_eight_weeks_and_assigns_contiguous_folds(spark):
    split = split_by_time(
        build_features(
            make_master_df(spark, make_linear_series("X", 28)), make_calendar_df(spark)
        )
    )
    assert values(split.holdout, "units") == [(number,) for number in range(21, 29)]
    assert values(assign_folds(split.train), "units", "fold") == list(
        zip(range(13, 21), [0, 0, 0, 1, 1, 1, 2, 2])
    )


def test_holdout_ends_at_last_row_with_complete_features(spark):
    for new_series_start in (29, 36, 37, 80):
        master_df = make_master_df(
            spark, [*make_linear_series("X", 28), ("NEW", week(new_series_start), 1)]
        )
        assert values(
            holdout_features(master_df, make_calendar_df(spark)), "units"
        ) == [(n,) for n in range(21, 29)]


def test_features_are_independent_of_partitioning_and_row_order(spark):
    master_df = make_master_df(
        spark, make_linear_series("X", 20) * 2 + make_linear_series("Y", 15)
    )
    calendar_df = make_calendar_df(spark)
    shuffled_df = master_df.repartition(5).sortWithinPartitions(F.hash("row_seq"))
    assert_same_rows(
        build_features(shuffled_df, calendar_df), build_features(master_df, calendar_df)
    )


def test_lags_and_rolling_means_share_one_shuffle(spark, sample_dir, capsys):
    read_training(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(customer") == 1
    assert plan.count("Window [lag(") == 1
