"""Compute sales trends from the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import trends
from shelfcast.plans.inputs import read_master_with_promos, read_master


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, quarter and year, per retailer and overall.

    `period` is formatted as "2024", "2024-Q3" or "2024-07". Rows with `scope` "all" have an empty `customer`. Row
    counts and units are additive across levels, but `selling_skus` (the exact distinct count of SKUs sold) is not.
    """
    return trends.compute_period_totals(read_master(spark, data_dir))


def sku_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's weekly sales week over week and year over year.

    Returns one row per SKU and Sunday, aggregated across retailers regardless of their week-ending day. The
    year-over-year offset is 52 weeks. An unreported week yields null, not zero.
    """
    return trends.compute_product_trends(read_master(spark, data_dir))


def top_skus_per_customer(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the `top` best-selling SKUs per retailer and year.

    Only SKUs with sales are ranked, and ties are broken by SKU. `unit_share` is the fraction of the retailer's
    total units for that year.
    """
    return trends.rank_best_sellers(read_master(spark, data_dir), top)


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's seasonal index by week of year, where 1 is the SKU's average.

    Returns one row per SKU and ISO week (`fw`) across all retailers and years. Missing weeks are not zero-filled.
    """
    return trends.compute_seasonal_index(read_master(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly sales reach using approximate distinct counts (about 1% error).

    Returns one row per Sunday, using only rows with sales. `row_count` and `units` are exact. The `skus`,
    `customers` and `series` counts and the rolling 12-week series count are estimated from sketches.
    """
    return trends.estimate_weekly_reach(read_master(spark, data_dir))


def approx_units_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of weekly units for each SKU, on and off promotion.

    `p50`, `p90` and `p99` are weekly unit values actually reported by a retailer, with a rank error of at most
    0.05%. `max_units` is exact.
    """
    return trends.estimate_unit_quantiles(read_master_with_promos(spark, data_dir))
