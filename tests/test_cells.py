"""Tests for parsing and normalizing date, number and SKU cells."""

from __future__ import annotations

from datetime import date

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from shelfcast.functions.cells import (
    coerce_numeric,
    is_blank,
    normal_sku,
    parse_dates,
    parse_number,
    parse_serial_date,
)
from shelfcast.functions.dates import (
    calendar_features,
    week_ending_sunday,
    date_literal,
    week_labels,
)
from shelfcast.functions.measures import round_units
from shelfcast.sources.xlsx import EPOCH_1900
from tests.odd_data import BAD_DATES, BAD_NUMBERS, BLANKS, GOOD_NUMBERS


def apply(spark, column_fn, cells):
    df = spark.createDataFrame([(cell,) for cell in cells], "cell string")
    return [value for (value,) in df.select(column_fn(col("cell"))).collect()]


@given(st.lists(st.dates(date(1000, 1, 1)), min_size=30, max_size=60))
def test_supported_date_formats_round_trip(spark, dates):
    formatted_dates = [
        (f"{d}", f"  {d} 23:59:59 ", f"{d.month}/{d.day}/{d.year}", f"{d:%m/%d/%Y}")
        for d in dates
    ]
    parsed = apply(
        spark, parse_dates, [text for variants in formatted_dates for text in variants]
    )
    assert parsed == [day for day in dates for _ in range(4)]


def test_invalid_or_unsupported_dates_parse_to_null(spark):
    cells = [
        *BAD_DATES,
        None,
        "",
        "2025",
        "2025-01-04T10:00:00",
        "0000-01-01",
        "2/29/2023",
        "５/1/2025",
    ]
    assert apply(spark, parse_dates, cells) == [None] * len(cells)


@given(st.lists(st.floats(-9e14, 9e14), min_size=30, max_size=60))
def test_numbers_round_trip_exactly(spark, numbers):
    cells = [*GOOD_NUMBERS, *map(repr, numbers)]
    assert apply(spark, parse_number, cells) == list(map(float, cells))


def test_invalid_numbers_parse_to_null_and_coerce_to_zero(spark):
    assert set(apply(spark, parse_number, BAD_NUMBERS)) == {None}
    assert set(apply(spark, coerce_numeric, BAD_NUMBERS)) == {0.0}


def test_is_blank_matches_unicode_whitespace(spark):
    assert all(apply(spark, is_blank, BLANKS))
    assert not any(apply(spark, is_blank, ["NA", "null", " 0 ", "\u200b"]))


def test_serial_dates_truncate_fractional_days(spark):
    dates = apply(
        spark,
        lambda cell: parse_serial_date(cell, date_literal(EPOCH_1900)),
        ["45661", "45661.99", "1e14", "x"],
    )
    assert dates == [date(2025, 1, 4), date(2025, 1, 4), None, None]


def test_normal_sku_normalizes_whitespace_case_and_numeric_formatting(spark):
    cases = {"\u00a0 zq-1\t": "ZQ-1", "00120.0": "120", "000": "0", "0.0": "0"}
    cases |= {unchanged: unchanged for unchanged in ("007A", "7.00", "é")}
    assert apply(spark, normal_sku, cases) == list(cases.values())


def test_calendar_features_use_iso_week_and_calendar_year(spark):
    def build_feature_array(cell):
        return array(*calendar_features(cell.cast("date")).values())

    assert apply(spark, build_feature_array, ["2024-12-30", "2023-01-01"]) == [
        [1, 12, 4, 2024, 1, 0],
        [52, 1, 1, 2023, 52, 6],
    ]


def test_week_ending_sunday_maps_sunday_to_itself(spark):
    sundays = apply(
        spark,
        lambda cell: week_ending_sunday(cell.cast("date")),
        ["2025-01-04", "2025-01-05", "2025-01-06"],
    )
    assert sundays == [date(2025, 1, 5), date(2025, 1, 5), date(2025, 1, 12)]


def test_round_units_rounds_half_to_even(spark):
    cells = ["0.5", "1.5", "2.5", "2.5000001", "-0.5", "-0.6"]
    assert apply(spark, lambda cell: round_units(cell.cast("double")), cells) == [
        0,
        2,
        2,
        3,
        0,
        -1,
    ]


def test_week_labels_are_chronological_across_year_boundary():
    assert week_labels(date(2024, 12, 22), 3) == ["12-22-24", "12-29-24", "01-05-25"]
