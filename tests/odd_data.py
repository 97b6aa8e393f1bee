"""A small dataset covering the edge cases that the input tables allow.

All names, figures and corrupt files are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta

from tests.xlsx_samples import workbook

# A forecast starting from this date spans ISO week 53 and a year boundary.
LATEST_DATE = date(2020, 12, 13)

# The last two names sort differently in code point order and UTF-16 order.
CUSTOMERS = [
    'Alder, "Inc."',
    'alder, "inc."',
    "#1 Home/Table\\",
    " padded ",
    "台所店",
    "￥ Mart",
    "\U0001f373 Mart",
]
SKUS = [
    "007",
    "7",
    "7.0",
    "0",
    "000",
    "X",
    "x",
    " X\u00a0",
    "NA",
    "null",
    "A&B<c>",
    "_x0041_",
    "é\r\n\x01",
    "K" * 200,
]
HOT_SERIES = (CUSTOMERS[0], "X")

BLANKS = [None, "", " ", "\t", "\u00a0\u3000", "\u2028\x85"]
BAD_DATES = ["TBD", "2020-02-30", "13/45/2020", "45672", "2020-1-5", "1/2/20"]
BAD_DATES += ["2020-12-06\n", "2020-12-06 24:00:00", "\t"]
BAD_NUMBERS = [None, "", "n/a", "1,200", "(3)", "$199.00", "NaN", "inf", "7d", "2_000"]
BAD_NUMBERS += ["７", "1e15", "1e999", "5\n", "."]
GOOD_NUMBERS = [
    "7",
    " 7.9 ",
    "-0.4",
    ".5",
    "3.",
    "+4",
    "008",
    "1.25E+2",
    "0",
    "-12",
    "0.6",
    "1e-400",
]
NOTES = [
    None,
    "",
    'pan 12", "red"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "cr\ronly",
    " pad ",
    "x" * 10_000,
]

_random = random.Random(7)


def _date_before_latest(weeks: int, days: int = 0) -> date:
    return LATEST_DATE - timedelta(weeks=weeks, days=days)


def _format_date_randomly(day: date) -> str:
    month_first = [f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%Y}"]
    return _random.choice([f"{day}", f" {day} ", f"{day} 23:59:59", *month_first])


def _make_master_rows() -> list[tuple]:
    weekly_dates = [_date_before_latest(weeks) for weeks in range(70)]
    date_patterns = [
        weekly_dates,
        [day for day in weekly_dates if _random.random() < 0.8],
        weekly_dates[:60] + weekly_dates[:3] + weekly_dates[10:14],
        [_date_before_latest(weeks, days=1) for weeks in range(60)],
        weekly_dates[:20]
        + [_date_before_latest(1, days=3), _date_before_latest(5, days=2)]
        + [None] * 2,
        weekly_dates[:15] + [None] * 14,
        [None] * 3,
        weekly_dates[30:50],
        weekly_dates[:5] + [date(1969, 12, 28)],
        weekly_dates[:1],
        weekly_dates[:12],
        weekly_dates[:13],
    ]
    series_keys = [
        (customer, sku)
        for customer in CUSTOMERS
        for sku in SKUS
        if (customer, sku) != HOT_SERIES
    ]
    rows = [
        (*key, day, _random.choice([0, 1, 2, 3, 5, 8, 20, 400]))
        for index, key in enumerate(_random.sample(series_keys, 30))
        for day in date_patterns[index % len(date_patterns)]
    ]
    rows += [("Gone & Co", "UNSOLD", day, 0) for day in weekly_dates[:55]]
    hot_series_dates = (
        weekly_dates[:60]
        + [LATEST_DATE] * 150
        + [_date_before_latest(3)] * 200
        + [None] * 40
    )
    rows += [(*HOT_SERIES, day, _random.randrange(4)) for day in hot_series_dates]
    _random.shuffle(rows)
    return [(3 * index - 100, *row) for index, row in enumerate(rows)]


def _feed(n_unit_columns: int, days_early: int = 0, extra: tuple = ()) -> list[tuple]:
    rows = []
    for seq in range(400):
        is_hot_key = seq % 3 == 0
        day = _date_before_latest(
            0 if is_hot_key else _random.randint(-20, 4), days_early + (seq % 11 == 1)
        )
        raw_date = _random.choice(
            [_format_date_randomly(day)] * 8
            + [_random.choice([None, "", "  "]), _random.choice(BAD_DATES)]
        )
        received_at = datetime(2020, 12, 20, 23, 30, tzinfo=UTC) + timedelta(
            hours=_random.choice([0, 1, 24, 500])
        )
        feed_id = 1 if is_hot_key else _random.choice([*range(1, 8), 99])
        sku = "X" if is_hot_key else _random.choice(SKUS * 2 + BLANKS)
        units = [
            _random.choice(GOOD_NUMBERS * 3 + BAD_NUMBERS)
            for _ in range(n_unit_columns)
        ]
        rows.append(
            (
                seq,
                feed_id,
                received_at,
                sku,
                raw_date,
                *units,
                *extra,
                _random.choice(NOTES),
            )
        )
    return rows


def _make_promotion_rows() -> list[tuple]:
    rows = []
    for _ in range(160):
        start = _date_before_latest(_random.randint(-14, 60), _random.randrange(7))
        end = start + timedelta(days=_random.choice([-3, 0, 3, 6, 13, 20, 70]))
        dates = [
            _random.choice(
                [_format_date_randomly(day)] * 12 + [None, _random.choice(BAD_DATES)]
            )
            for day in (start, end)
        ]
        regular_price = _random.choice(["100", "100", "100.0", " 2e2 ", "0", "$199.00"])
        promo_price = _random.choice(["70", "80", "90", "125", None])
        deep_discount_price = _random.choice([None, None, "60", "80", "n/a"])
        rows.append(
            (
                _random.choice([*SKUS, *SKUS, "X", "NEVER", None, " "]),
                *dates,
                regular_price,
                promo_price,
                deep_discount_price,
            )
        )
    rows += [
        (
            "X",
            f"{_date_before_latest(3)}",
            f"{_date_before_latest(2)}",
            "100",
            f"{50 + n % 5}",
            "51",
        )
        for n in range(300)
    ]
    rows += [
        ("7", f"{_date_before_latest(1)}", "9999-12-31", "100", "95"),
        ("007", "0001-01-01", f"{_date_before_latest(50)}", "100", "99"),
    ]
    _random.shuffle(rows)
    return [(2 * index - 7, *row) for index, row in enumerate(rows)]


def _make_stock_rows(master_rows: list[tuple]) -> list[tuple]:
    series_keys = [
        *sorted({row[1:3] for row in master_rows})[3:],
        (CUSTOMERS[0], None),
        ("Nobody", "X"),
    ]
    snapshot_dates = [
        None,
        _date_before_latest(-1),
        LATEST_DATE,
        LATEST_DATE,
        _date_before_latest(2),
    ]
    quantities = [None, -5, 0, 6, 25, 60, 9000]
    rows = [
        (*key, _random.choice(snapshot_dates), _random.choice(quantities))
        for key in series_keys
        for _ in range(3)
    ]
    return rows + rows[:10]


def _make_model_rows() -> list[tuple]:
    def make_split(
        feature: str, threshold: float, low_child: int, high_child: int
    ) -> dict:
        return {
            "feature": feature,
            "threshold": threshold,
            "low_child": low_child,
            "high_child": high_child,
        }

    def make_leaves(*values: float) -> list[dict]:
        return [{"leaf_value": value} for value in values]

    stump_thresholds = {
        **{
            "week": 53,
            "month": 2,
            "quarter": 4,
            "year": 2021,
            "weekofyear": 2,
            "weekday": 6,
        },
        **{f"rolling_{size}": 4.0371 for size in (2, 3, 4, 6, 12)},
        **{f"lag_{lag}": 3 for lag in (1, 2, 3, 4, 6, 12)},
        **{
            "promo": 1,
            "discount": 0.15,
            "promo_lag_1": 1,
            "promo_lag_2": 1,
            "promo_lag_3": 1,
        },
    }
    trees = [
        [
            make_split(feature, float(threshold), 2, 1),
            *make_leaves(_random.uniform(0, 0.2), _random.uniform(-0.1, 0)),
        ]
        for feature, threshold in stump_thresholds.items()
    ]
    trees.append(make_leaves(0.9))
    trees.append(
        [
            make_split("rolling_12", 0.0371, 4, 3),
            *make_leaves(0.3, 1.4),
            make_split("lag_1", 20.0, 1, 2),
            *make_leaves(-2.0),
        ]
    )
    return list(zip(_random.sample(range(-5, 200), len(trees)), trees))


def _make_workbook_rows() -> list[tuple]:
    week_end = workbook(
        [
            ["Net Units", "SKU", "Week End", "SKU"],
            [2.9, "007", 44178.75, "ignored"],
            ["1,200", 12345, "12/6/2020"],
            [-4, " X ", None],
            [1, None, 44178, "ignored"],
            [],
            [1, "\t", 44178],
            [1, "X", "44178"],
            [1, "X", 1e14],
        ]
    )
    two_channel = workbook(
        [["SKU", "Week End", "Retail Units", "Direct Units"], ["X", 42716, 0.6, "0.6"]],
        True,
    )
    week_start = workbook([["SKU", "Week Start", "Net Units"], ["X", "2020-12-27", 5]])
    files = [
        (2, week_end),
        (1, two_channel),
        (3, week_start),
        (2, week_end),
        (99, week_end),
        (1, week_start),
        (2, week_end[:-40]),
        (99, b""),
        (2, workbook([["SKU", "Week End", "Net Units"]])),
        (3, workbook([])),
    ]
    received_at = datetime(2021, 1, 5, tzinfo=UTC)
    return [
        (file_id, feed_id, f"file{file_id}.xlsx", received_at, content)
        for file_id, (feed_id, content) in enumerate(files, 1)
    ]


_LAYOUTS = ["two_channel", "week_end", "week_start"]
_MASTER_ROWS = _make_master_rows()

ROWS_BY_TABLE = {
    "feed_registry": [
        (index + 1, name, _LAYOUTS[index % 3], "inbox")
        for index, name in enumerate([*CUSTOMERS, "Silent"])
    ],
    "feed_two_channel": _feed(2),
    "feed_week_end": _feed(1, extra=("1,00",)),
    "feed_week_start": _feed(1, days_early=7),
    "feed_workbooks": _make_workbook_rows(),
    "master_history": _MASTER_ROWS,
    "promo_calendar": _make_promotion_rows(),
    "stock_snapshots": _make_stock_rows(_MASTER_ROWS),
    "lead_times": [
        (n, CUSTOMERS[n % 3], days) for n, days in enumerate([7, 0, None, 999, 21, -3])
    ],
    "open_orders": [
        (n, customer, sku, day and day + timedelta(n % 90), n % 7 - 1)
        for n, (customer, sku, day, _) in enumerate(_make_stock_rows(_MASTER_ROWS))
    ],
    "saved_model": _make_model_rows(),
}
