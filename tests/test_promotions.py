"""Tests for loading the promotion calendar and joining it to sales."""

from __future__ import annotations

from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.errors import DataQualityError, MissingColumnError
from shelfcast.operators.promo_analysis import find_overlapping_promotions
from shelfcast.operators.promotions import promo_interval_join
from shelfcast.plans.promotions.calendar import promo_calendar_load
from tests.tables import (
    make_calendar_df,
    write_input_tables,
    make_master_df,
    values,
    week,
)
from tests.xlsx_samples import workbook

SKUS = st.sampled_from("XY")
DAYS = st.dates(week(-12), week(12))
PROMOTIONS = st.lists(
    st.tuples(SKUS, DAYS, DAYS, st.just(64), st.integers(0, 80)),
    min_size=10,
    max_size=30,
)


def test_last_listed_promotion_takes_precedence(spark):
    calendar_df = make_calendar_df(
        spark,
        [
            ("X", week(0), week(2), 100, 70),
            ("X", week(1), week(1), 100, 90),
            ("X", week(2), week(2), 100, None),
            ("X", week(2, days=2), week(2, days=6), 100, 50),
            ("X", week(4), week(4), 100, 125),
            ("X", week(5), week(5), 0, 5),
            ("x", week(0), week(9), 100, 1),
        ],
    )
    master_df = make_master_df(
        spark, [("X", day, 1) for day in [*map(week, range(7)), None]]
    )
    actual = values(
        promo_interval_join(master_df, calendar_df), "promo", "discount", by="row_seq"
    )
    assert actual == [
        (1, 0.3),
        (1, 0.1),
        (1, None),
        (0, 0.0),
        (1, -0.25),
        (1, None),
        (0, 0.0),
        (0, 0.0),
    ]


@given(PROMOTIONS)
def test_interval_join_matches_applying_promotions_sequentially(spark, promotions):
    sales = [(sku, week(-10, days), 1) for sku in "XY" for days in range(140)]
    expected = []
    for sku, day, _ in sales:
        discounts = [
            1 - price / 64
            for promo_sku, start, end, _, price in promotions
            if promo_sku == sku and start <= day <= end
        ]
        expected.append((1, discounts[-1]) if discounts else (0, 0.0))
    joined_df = promo_interval_join(
        make_master_df(spark, sales), make_calendar_df(spark, promotions)
    )
    assert values(joined_df, "promo", "discount", by="row_seq") == expected


@given(PROMOTIONS)
def test_overlaps_match_brute_force_search(spark, promotions):
    expected = [
        (earlier_seq, later_seq, max(a[1], b[1]), min(a[2], b[2]))
        for (earlier_seq, a), (later_seq, b) in combinations(
            enumerate(promotions, 1), 2
        )
        if a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2])
    ]
    overlaps_df = find_overlapping_promotions(make_calendar_df(spark, promotions))
    assert (
        values(overlaps_df, "earlier_seq", "later_seq", "overlap_start", "overlap_end")
        == expected
    )


def test_invalid_dates_raise_in_strict_mode_and_are_reported_otherwise(spark, tmp_path):
    rows = [
        (1, "X", "2025-01-04", "TBD"),
        (2, "X", None, " "),
        (3, "X", "1/4/2025", "1/5/2025"),
    ]
    data_dir = write_input_tables(tmp_path / "in", promo_calendar=rows)
    output_dir = tmp_path / "out"
    with pytest.raises(DataQualityError, match="TBD"):
        promo_calendar_load(spark, data_dir, str(output_dir), strict=True)
    assert not output_dir.exists()
    assert promo_calendar_load(spark, data_dir, str(output_dir)).count() == 3
    assert pq.read_table(output_dir / "unreadable_dates")["promo_seq"].to_pylist() == [
        1
    ]


def test_loads_calendar_from_excel_workbook(spark, tmp_path):
    sheet = [
        ["PMAP", "SKU", "Start Date", "End Date", "MAP"],
        [75, "007", 45661, "1/11/2025", 100],
        [],
        ["n/a", 7, "45661", 45668.5, 100],
    ]
    (tmp_path / "promo_calendar.xlsx").write_bytes(workbook(sheet))
    calendar_df = promo_calendar_load(spark, str(tmp_path))
    assert values(
        calendar_df, "promo_seq", "sku", "start_date", "end_date", "discount", "status"
    ) == [
        (2, "007", week(0), week(1), 0.25, "usable"),
        (4, "7", None, week(1), None, "no_dates"),
    ]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (workbook([["SKU", "MAP"]]), MissingColumnError),
        (b"not a workbook", DataQualityError),
    ],
    ids=["incomplete", "unreadable"],
)
def test_invalid_calendar_workbook_raises(spark, tmp_path, content, error):
    (tmp_path / "promo_calendar.xlsx").write_bytes(content)
    with pytest.raises(error):
        promo_calendar_load(spark, str(tmp_path))
