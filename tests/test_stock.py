"""Tests for stock coverage, using hand-calculated expected values for a forecast of 4, 0, 4 and 2 units."""

from __future__ import annotations

import pytest

from shelfcast.functions.dates import date_literal
from shelfcast.operators.inventory import (
    risk_by_product,
    stock_cover,
    get_stock_as_of,
    compute_weekly_requirements,
)
from shelfcast.operators.report import pivot_forecast
from shelfcast.schemas import STOCK_SNAPSHOTS
from tests.tables import as_arrow, values, week

STOCK_COUNTS = {"a": None, "b": -3, "c": 4, "d": 5, "e": 10, "f": 11}


def make_stock_df(spark, rows):
    return get_stock_as_of(
        spark.createDataFrame(as_arrow(STOCK_SNAPSHOTS, rows)), date_literal(week(0))
    )


@pytest.fixture
def forecast(spark):
    predictions = list(enumerate([3.5, -0.9, 4.4, 2.5], 1))
    rows = [
        (shop, "X", step, week(step), units)
        for shop in STOCK_COUNTS
        for step, units in predictions
    ]
    return spark.createDataFrame(
        rows, "customer string, sku string, step int, week_end date, predicted double"
    )


@pytest.fixture
def stock(spark):
    return make_stock_df(
        spark, [(shop, "X", week(0), units) for shop, units in STOCK_COUNTS.items()]
    )


def test_stock_as_of_uses_minimum_count_from_latest_valid_snapshot(spark):
    snapshots = [
        (week(-2), 1),
        (week(-1), 9),
        (week(-1), 7),
        (week(-1), 7),
        (week(0), None),
        (week(1), 3),
        (None, 2),
    ]
    stock_df = make_stock_df(
        spark, [("shop", "X", *snapshot) for snapshot in snapshots]
    )
    assert values(stock_df, "counted_on", "on_hand") == [(week(-1), 7)]


def test_stock_cover_ends_when_cumulative_demand_reaches_on_hand(forecast, stock):
    cover_df = stock_cover(pivot_forecast(forecast, 4), stock, 4)
    assert values(
        cover_df, "on_hand", "weeks_of_supply", "shortfall_units", by="customer"
    ) == [
        (None, None, None),
        (0, 0, 10),
        (4, 1, 6),
        (5, 2.25, 5),
        (10, 4, 0),
        (11, None, 0),
    ]
    assert risk_by_product(cover_df).collect() == [("X", 6, 1, 1, 2, 1, 1, 21)]


def test_weekly_requirements_sum_to_shortfall(forecast, stock):
    requirements = values(
        compute_weekly_requirements(forecast, stock),
        "short_series",
        "demand_units",
        "needed_units",
        by="step",
    )
    assert requirements == [(1, 20, 4), (0, 0, 0), (3, 20, 11), (3, 10, 6)]
