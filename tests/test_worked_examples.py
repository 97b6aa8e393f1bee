"""End-to-end job tests on small datasets with hand-calculated expected values.

The model predicts 3 units if the previous week's sales were below 5, and 9 otherwise. Promotions override this:
it predicts 19 in a promotion week and 1 in the week after. Alder sells 4 units of X per week, except for 6 in week
18 and 10 in its final week, 19. Birch sells 8 units of Y per week, except for 2 in its final week, 12. The holdout
set is therefore Alder's weeks 12 to 19 and Birch's week 12.
"""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pytest import approx

from shelfcast.cli import get_all_jobs
from tests.tables import RECEIVED_AT, REGISTRY, write_input_tables, values, week

JOBS = get_all_jobs()


def split(feature, threshold, low_child):
    return {
        "feature": feature,
        "threshold": threshold,
        "low_child": low_child,
        "high_child": low_child + 1,
    }


def leaf(units):
    return {"leaf_value": math.log1p(units)}


MODEL = [
    (
        1,
        [
            split("promo", 0.5, 1),
            split("promo_lag_1", 0.5, 3),
            leaf(19),
            split("lag_1", 5, 5),
            leaf(1),
            leaf(3),
            leaf(9),
        ],
    )
]
SALES = [("Alder", "X", week(n), units) for n, units in enumerate([4] * 18 + [6, 10])]
SALES += [("Birch", "Y", week(n), units) for n, units in enumerate([8] * 12 + [2])]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, sales=SALES, promotions=(), **tables):
        promo_rows = [
            (seq, *(value and str(value) for value in row))
            for seq, row in enumerate(promotions, 1)
        ]
        master_rows = [(seq, *row) for seq, row in enumerate(sales, 1)]
        tables |= {
            "master_history": master_rows,
            "promo_calendar": promo_rows,
            "saved_model": MODEL,
            "feed_registry": REGISTRY,
        }
        return JOBS[name](spark, write_input_tables(tmp_path, **tables))

    return run_job


def test_holdout_accuracy(run):
    # Alder's residuals are 1 (six times), 3 and 1; Birch's is -7.
    rows = {row[:2]: row[2:] for row in run("holdout_accuracy").collect()}
    assert rows["all", ""] == approx((9, 42, math.sqrt(65 / 9), 17 / 9, 3 / 9, 17 / 42))
    assert (
        rows["customer", "Alder"]
        == rows["sku", "X"]
        == approx((8, 40, math.sqrt(2), 1.25, 1.25, 0.25))
    )
    assert rows["week", "2025-03-29"] == approx((2, 6, 5, 4, -3, 8 / 6))
    assert len(rows) == 1 + 2 + 2 + 8


def test_residual_profile(run):
    low_bin, high_bin = sorted(run("residual_profile").collect())
    assert low_bin == approx((1, 3, 3.3, 7, 3, 9 / 7, math.sqrt(4 / 7)))
    assert high_bin == approx((20, 8.7, 9, 2, 9, -3, math.sqrt(32)))


def test_baseline_accuracy(run):
    rows = values(
        run("baseline_accuracy").filter("customer = 'Alder'"),
        "method",
        "rmse_units",
        "mae_units",
        "relative_mae",
    )
    assert rows[0] == approx(("lag_1", math.sqrt(20 / 8), 6 / 8, 1))
    assert rows[2] == approx(("rolling_4", math.sqrt((4 + 5.5**2) / 8), 7.5 / 8, 1.25))
    assert rows[3] == approx(("saved_model", math.sqrt(2), 10 / 8, 10 / 6))


def test_feature_profile(run):
    rows = {row.feature: row for row in run("feature_profile").collect()}
    assert {row.split for row in rows.values()} == {"holdout"}
    assert rows["lag_1"][2:7] == approx((9, 4, 8, 42 / 9, math.sqrt(2)))
    assert rows["weekday"][2:] == (9, 5, 5, 5, 0, None)


def test_forecast_drivers(run):
    # Seven of the nine training rows reach the 3-unit leaf, and two reach the 9-unit leaf.
    base = 4 ** (7 / 9) * 10 ** (2 / 9)
    promo_sales = [("Cedar", "Z", week(19), 7)]
    drivers_df = run(
        "forecast_drivers", SALES + promo_sales, [("Z", week(19), week(19), 10, 8)]
    )
    assert values(
        drivers_df.filter("abs(factor - 1) > 1e-9"),
        "sku",
        "week_end",
        "feature",
        "feature_value",
        "factor",
        "predicted",
    ) == [
        ("X", week(20), "lag_1", 10, approx(10 / base), approx(9)),
        ("Y", week(20), "lag_1", 0, approx(4 / base), approx(3)),
        ("Z", week(20), "promo_lag_1", 1, approx(2 / base), approx(1)),
    ]
    assert values(drivers_df, "base_units") == [(approx(base - 1),)] * 66


def test_forecast_drivers_average_children_of_nodes_without_training_rows(run):
    rows = run("forecast_drivers", SALES[:2]).collect()
    assert rows[0].base_units == approx(
        math.sqrt(20 * math.sqrt(2 * math.sqrt(4 * 10))) - 1
    )
    assert (1 + rows[0].base_units) * math.prod(row.factor for row in rows) == approx(
        1 + 3
    )


def test_forecast_rollup(run):
    rows = values(
        run("forecast_rollup").filter("step = 3"),
        "scope",
        "member",
        "series_count",
        "forecast_units",
        "cumulative_units",
    )
    assert rows[:3] == [
        ("all", "", 2, 12, 36),
        ("customer", "Alder", 1, 9, 27),
        ("customer", "Birch", 1, 3, 9),
    ]


def test_rolling_origin_backtest(run):
    # With week 7 as the origin, the forecast is 3 for Alder and 9 for Birch at every step.
    rows = {row[:2]: row[2:] for row in run("rolling_origin_backtest").collect()}
    assert rows[week(7), 1] == approx((2, 2, 1, 1, 0))
    assert rows[week(7), 5] == approx((2, 2, 5, 4, -3))
    assert rows[week(7), 12] == approx((2, 1, 7, 7, 7))
    assert rows[week(-5), 1] == (0, 0, None, None, None) and len(rows) == 36


def test_forecast_vs_actuals(run):
    feed_rows = [
        (1, 2, RECEIVED_AT, "Y", str(week(20)), "5"),
        (2, 2, RECEIVED_AT - timedelta(1), "Y", str(week(20)), "50"),
    ]
    result_df = run("forecast_vs_actuals", feed_week_end=feed_rows).filter(
        "customer = 'Birch' AND step < 3"
    )
    assert [row[3:] for row in sorted(result_df.collect())] == [
        (1, 1, 3, 5, 2, 0.4),
        (1, 0, 0, 0, 0, None),
    ]


def test_order_plan(run):
    # Alder's demand is 9 units per week, with 10 in stock, 5 overdue and 20 arriving in the third week.
    orders = [
        (1, "Alder", "X", week(15), 5),
        (2, "Alder", "X", week(22), 20),
        (3, "Alder", "X", None, 99),
    ]
    lead_times = [(1, "Alder", 30), (2, "Alder", 10), (3, "Alder", 999)]
    plan_df = run(
        "order_plan",
        stock_snapshots=[("Alder", "X", week(19), 10)],
        open_orders=orders,
        lead_times=lead_times,
    )
    assert values(
        plan_df.filter("step < 7"), "step", "order_units", "order_by", "too_late"
    ) == [
        (2, 3, week(21, days=-16), True),
        (5, 7, week(24, days=-16), False),
        (6, 9, week(25, days=-16), False),
    ]


IRREGULAR_ROWS = [
    ("b", "9", week(3), 2),
    ("b", "9", None, 9),
    ("b", "9", week(0), 1),
    ("b", "9", week(3), 5),
    ("a", "10", None, 4),
]


def test_series_latest_rows(run):
    assert values(
        run("series_latest_rows", IRREGULAR_ROWS), "row_seq", "units", "tied_rows"
    ) == [(1, 2, 2), (4, 5, 2)]


def test_lag_definition_mismatch(run):
    # Row-based lag 1 gives 1 and 2 for the last two rows, and lag 2 gives 1 for the last row.
    # The corresponding calendar weeks have no data.
    assert sorted(run("lag_definition_mismatch", IRREGULAR_ROWS).collect()) == [
        ("b", 1, 2, 2, 1.5),
        ("b", 2, 1, 1, 1),
    ]


PROMO_SALES = [("a", "X", week(n), units) for n, units in enumerate([1, 7, 1])]
PROMO_SALES += [
    ("b", "X", week(0), 4),
    ("b", "X", week(1), 19),
    ("c", "X", week(1), 50),
    ("c", "Y", week(1), 50),
]
PROMOTIONS = [
    ("X", week(1), week(1), 10, 1),
    ("X", week(1, days=-3), week(1, days=3), 10, 5),
    ("X", week(2, days=-5), week(2, days=-1), 10, 2),
    ("x", week(0), week(2), 10, 2),
    ("X", week(2), week(0), 10, 2),
]


def test_promo_coverage_audit(run):
    assert [
        row[1:]
        for row in sorted(
            run("promo_coverage_audit", PROMO_SALES, PROMOTIONS).collect()
        )
    ] == [
        (3, 0, 0, "overridden"),
        (3, 3, 76, "effective"),
        (0, 0, 0, "no_week"),
        (0, 0, 0, "unknown_sku"),
        (0, 0, 0, "unusable"),
    ]


def test_promo_lift_by_sku(run):
    assert run("promo_lift_by_sku", PROMO_SALES, PROMOTIONS).collect() == [
        ("X", 2, 2, 26, 5, 5.2)
    ]


def test_discount_response_by_sku(run):
    # A 50% discount quadruples (1 + units) for both comparable customers.
    rows = sorted(run("discount_response_by_sku", PROMO_SALES, PROMOTIONS).collect())
    assert rows == [("X", 6, 3, round(math.log(4) / 0.5, 6)), ("Y", 1, 0, None)]


def test_sku_weekly_trend_and_seasonal_index(run):
    sales = [*PROMO_SALES[:5], ("a", "X", week(53, days=1), 13)]
    assert [row[2:] for row in sorted(run("sku_weekly_trend", sales).collect())] == [
        (5, 2, None, None, None),
        (26, 2, 5, None, None),
        (1, 1, 26, None, None),
        (13, 1, None, 26, 0.5),
    ]
    seasonal_rows = [row[1:] for row in sorted(run("seasonal_index", sales).collect())]
    assert seasonal_rows == [
        approx((1, 2, 2.5, 1 / 3)),
        approx((2, 3, 13, 13 / 7.5)),
        approx((3, 1, 1, 1 / 7.5)),
    ]


def test_top_skus_per_customer(run):
    top_skus_df = run(
        "top_skus_per_customer", [*PROMO_SALES, ("c", "W", week(1), 0)]
    ).filter("customer = 'c'")
    assert values(top_skus_df, "sku_rank", "sku", "units", "unit_share") == [
        (1, "X", 50, 0.5),
        (2, "Y", 50, 0.5),
    ]


FEED_LINES = [
    ("X", "2025-01-04", "2.5", "1"),
    ("X", "2025-01-18", "-4", "n/a"),
    ("X", None, "1", None),
    (" ", "", "1", "1"),
    (None, None, "1", "1"),
    ("X", "TBD", "1", "1"),
]
TWO_CHANNEL_ROWS = [(seq, 1, RECEIVED_AT, *line) for seq, line in enumerate(FEED_LINES)]


def test_master_null_profile(run):
    rows = run("master_null_profile", feed_two_channel=TWO_CHANNEL_ROWS).collect()
    expected = dict.fromkeys(("week_end", "fw", "month", "quarter", "year"), (2, 4))
    assert {row[0]: row[1:] for row in rows} == expected | dict.fromkeys(
        ("sku", "units", "customer"), (0, 4)
    )


def test_feed_units_reconciliation_and_channel_mix(run):
    assert run(
        "feed_units_reconciliation", feed_two_channel=TWO_CHANNEL_ROWS
    ).collect() == [("Alder", 3, 2, 1, 4, 4.5, 0.5, 4)]
    assert run("channel_mix", feed_two_channel=TWO_CHANNEL_ROWS).collect() == [
        ("Alder", 2025, 1, 2, -1.5, 1, None)
    ]


def test_feed_delivery_status(run):
    status_df = run(
        "feed_delivery_status",
        feed_two_channel=TWO_CHANNEL_ROWS,
        feed_week_end=[(1, 2, RECEIVED_AT, "X", "1/5/2025", "1")],
    )
    assert values(
        status_df,
        "customer",
        "row_count",
        "reported_weeks",
        "late_rows",
        "last_week_end",
        "weeks_behind",
    ) == [
        ("Alder", 2, 2, 1, week(2), 0),
        ("Birch", 1, 1, 1, week(0, days=1), 1),
        ("Cedar", 0, 0, 0, None, None),
    ]
