"""Test that sketches, quantiles and forecast intervals stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from shelfcast.operators.trends import estimate_unit_quantiles, estimate_weekly_reach
from shelfcast.plans.master.trends import approx_units_quantiles, approx_weekly_reach
from tests.compare import run_reference_sql
from tests.tables import values

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def assert_quantile(estimate, sample, quantile):
    """Assert that the estimate is a value in the sample with a rank error of at most 0.5%."""
    sample = np.asarray(sample, float)
    assert np.isclose(sample, estimate, rtol=0, atol=1e-9).any()
    assert (sample < estimate - 1e-9).mean() <= quantile + 0.005
    assert (sample <= estimate + 1e-9).mean() >= quantile - 0.005


def test_weekly_reach_approximates_exact_counts(spark, plans, data_dir):
    exact_by_week = {
        row["week_end"]: row
        for row in run_reference_sql("exact_weekly_reach", data_dir).to_pylist()
    }
    estimates = approx_weekly_reach(spark, data_dir).collect()
    assert sorted(row.week_end for row in estimates) == sorted(exact_by_week)
    for row in estimates:
        expected = exact_by_week[row.week_end]
        assert (row.row_count, row.units) == (expected["row_count"], expected["units"])
        for name in ("skus", "customers", "series", "series_12_weeks"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)
    plans.assert_scalable()


def test_weekly_reach_is_within_tolerance_at_high_cardinality(spark):
    master_df = spark.range(400_000).selectExpr(
        "string(id % 50000) AS customer",
        "string(id div 5) AS sku",
        "date'2025-01-05' + int(id % 2) * 7 AS week_end",
        "1 AS units",
    )
    _, second_week = values(
        estimate_weekly_reach(master_df),
        "customers",
        "skus",
        "series",
        "series_12_weeks",
        by="week_end",
    )
    assert second_week == pytest.approx((25_000, 80_000, 200_000, 400_000), rel=0.03)


def test_unit_quantiles_are_within_rank_tolerance(spark, plans, data_dir):
    groups = defaultdict(list)
    for row in run_reference_sql("promo_marking", data_dir).to_pylist():
        if row["week_end"]:
            groups[row["sku"], row["promo"]].append(row["units"])
    rows = approx_units_quantiles(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(units), max(units)) for key, units in groups.items()
    )
    for row in rows:
        for name, quantile in QUANTILES.items():
            assert_quantile(row[name], groups[row.sku, row.promo], quantile)
    plans.assert_scalable()


def test_unit_quantiles_are_within_tolerance_for_large_group(spark):
    sales_df = spark.range(200_000).selectExpr(
        "'X' AS sku", "0 AS promo", "current_date() AS week_end", "id AS units"
    )
    (row,) = estimate_unit_quantiles(sales_df).collect()
    for name, quantile in QUANTILES.items():
        assert_quantile(row[name], range(200_000), quantile)
