"""Forecast-based inventory planning for retailers: weeks of supply, stockout risk and replenishment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.forecast import forecast_weeks, series_state
from shelfcast.operators.inventory import (
    lead_days,
    plan_replenishment_orders,
    risk_by_product,
    stock_cover,
    get_stock_as_of,
    compute_scheduled_receipts,
    compute_weekly_requirements,
)
from shelfcast.operators.ordering import get_date_range
from shelfcast.operators.report import pivot_forecast
from shelfcast.plans.inputs import read_master_and_calendar, read_model
from shelfcast.schemas import HORIZON, LEAD_TIMES, OPEN_ORDERS, STOCK_SNAPSHOTS
from shelfcast.sources.tables import read_table


def weeks_of_supply(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Compute weeks of supply per retailer and product from the latest stock snapshot before the forecast starts.

    Returns one row per forecast series. `weeks_of_supply` assumes no replenishment and is null if `on_hand` lasts
    beyond the horizon; `shortfall_units` is the unmet part of `demand_units`. For series without a snapshot, only
    demand is populated.
    """
    model = read_model(spark, data_dir, model_path)
    master, calendar = read_master_and_calendar(spark, data_dir)
    origin = get_date_range(master).last
    pivoted = pivot_forecast(
        forecast_weeks(series_state(master, calendar, [origin]), model, horizon),
        horizon,
    )
    return stock_cover(
        pivoted,
        get_stock_as_of(read_table(spark, data_dir, STOCK_SNAPSHOTS), origin),
        horizon,
    )


def stock_risk_levels(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    horizon: int = HORIZON,
    high_risk_weeks: float = 4.0,
) -> DataFrame:
    """Count each product's retailers by stockout risk level and sum their shortfall units.

    The levels are: no stock snapshot, out of stock, high risk (under `high_risk_weeks` of supply), low risk
    (stockout later within the horizon) and covered.
    """
    return risk_by_product(
        weeks_of_supply(spark, data_dir, model_path, horizon), high_risk_weeks
    )


def replenishment_schedule(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Compute the units of each product that retailers must receive each week to avoid stockouts.

    Returns one row per SKU and `step`, aggregated over retailers with a stock snapshot. `needed_units` is that
    week's demand net of remaining on-hand stock, and `short_series` counts the retailers with a shortfall.
    """
    model = read_model(spark, data_dir, model_path)
    master, calendar = read_master_and_calendar(spark, data_dir)
    origin = get_date_range(master).last
    forecast = forecast_weeks(series_state(master, calendar, [origin]), model, horizon)
    return compute_weekly_requirements(
        forecast, get_stock_as_of(read_table(spark, data_dir, STOCK_SNAPSHOTS), origin)
    )


def order_plan(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Plan each retailer's order quantities and deadlines, net of on-hand stock and open orders.

    Returns one row per series with a stock snapshot and forecast week that needs a delivery. `order_by` is the last
    date on which `order_units` can be ordered to arrive by the start of that week, and `too_late` flags a missed
    deadline. Both are null for retailers without a valid entry in `lead_times`.
    """
    model = read_model(spark, data_dir, model_path)
    master, calendar = read_master_and_calendar(spark, data_dir)
    origin = get_date_range(master).last
    return plan_replenishment_orders(
        forecast_weeks(series_state(master, calendar, [origin]), model, horizon),
        get_stock_as_of(read_table(spark, data_dir, STOCK_SNAPSHOTS), origin),
        compute_scheduled_receipts(read_table(spark, data_dir, OPEN_ORDERS), origin),
        lead_days(read_table(spark, data_dir, LEAD_TIMES)),
    )
