"""Tests for master table audits, resampling and totals, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date
from shelfcast.operators.series import (
    resample_weekly,
    find_duplicate_weeks,
    find_reporting_gaps,
)
from shelfcast.operators.trends import compute_period_totals
from tests.tables import make_master_df, values, week

IRREGULAR_ROWS = [
    ("X", week(0), 1),
    ("X", week(3), 2),
    ("X", week(3), 3),
    ("X", week(0), 1),
    ("X", None, 9),
]


def sunday(number):
    return week(number, days=1)


def test_finds_duplicate_weeks_and_reporting_gaps(spark):
    master_df = make_master_df(spark, IRREGULAR_ROWS)
    columns = [
        "week_end",
        "row_count",
        "distinct_units",
        "first_units",
        "last_units",
        "at_series_end",
    ]
    assert values(find_duplicate_weeks(master_df), *columns) == [
        (week(0), 2, 1, 1, 1, False),
        (week(3), 2, 2, 2, 3, True),
    ]
    assert values(
        find_reporting_gaps(master_df), "last_before", "first_after", "missing_weeks"
    ) == [(week(0), week(3), 2)]


def test_resample_weekly_returns_one_row_per_sunday(spark):
    weekly_rows = values(
        resample_weekly(make_master_df(spark, IRREGULAR_ROWS)),
        "week_end",
        "units",
        "is_filled",
    )
    assert weekly_rows == [
        (sunday(0), 1, False),
        (sunday(1), 0, True),
        (sunday(2), 0, True),
        (sunday(3), 3, False),
    ]


def test_period_totals_count_distinct_skus_with_sales(spark):
    rows = [
        ("X", date(2024, 10, 5), 1),
        ("X", date(2024, 12, 31), 2),
        ("Y", date(2024, 12, 7), 0),
    ]
    totals_df = compute_period_totals(
        make_master_df(spark, [*rows, ("Y", date(2024, 3, 2), 4)])
    ).filter("scope = 'all'")
    assert values(totals_df, "period", "row_count", "units", "selling_skus") == [
        ("2024", 4, 7, 2),
        ("2024-03", 1, 4, 1),
        ("2024-10", 1, 1, 1),
        ("2024-12", 2, 2, 1),
        ("2024-Q1", 1, 4, 1),
        ("2024-Q4", 3, 3, 1),
    ]
