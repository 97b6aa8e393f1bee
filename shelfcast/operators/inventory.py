"""Compare retailer inventory with the forecast to compute stock cover and plan replenishment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    lag,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from shelfcast.functions.measures import clamp_negative_units, round_units
from shelfcast.operators.lookups import lookup_join
from shelfcast.operators.report import week_columns
from shelfcast.schemas import HORIZON, SERIES_KEY
from shelfcast.sources.storage import checkpoint


def get_stock_as_of(snapshots: DataFrame, as_of_date: Column) -> DataFrame:
    """Return each series' latest stock count on or before `as_of_date`. Same-day ties resolve to the lowest count."""
    valid_snapshots = snapshots.filter(
        (col("counted_on") <= as_of_date) & col("on_hand").isNotNull()
    )
    stock = clamp_negative_units(col("on_hand"))
    return valid_snapshots.groupBy(*SERIES_KEY).agg(
        F.max("counted_on").alias("counted_on"),
        max_by(stock, struct("counted_on", -stock)).alias("on_hand"),
    )


def stock_cover(
    wide_forecast: DataFrame, stock: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Compute weeks of supply and shortfall units per series, assuming no replenishment.

    `weeks_of_supply` prorates the final week by the fraction of its demand that can be met, and is null if
    stock outlasts the horizon. Only demand is populated for a series without a stock count.
    """
    on_hand = col("on_hand")

    def deplete_stock(acc: Column, demand: Column) -> Column:
        fill_rate = (
            when(acc.stock <= 0, 0.0)
            .when(acc.stock >= demand, 1.0)
            .otherwise(acc.stock / demand)
        )
        return struct(
            (acc.weeks + fill_rate).alias("weeks"), (acc.stock - demand).alias("stock")
        )

    supply_weeks = aggregate(
        "demand", struct(lit(0.0).alias("weeks"), on_hand.alias("stock")), deplete_stock
    ).weeks
    shortfall = col("demand_units") - on_hand
    return (
        wide_forecast.withColumn(
            "demand",
            array(*(clamp_negative_units(col(name)) for name in week_columns(horizon))),
        )
        .withColumn(
            "demand_units",
            aggregate(
                "demand", lit(0).cast("long"), lambda total, units: total + units
            ),
        )
        .join(stock, SERIES_KEY, "left")
        .select(
            *SERIES_KEY,
            "demand_units",
            "counted_on",
            "on_hand",
            when(shortfall >= 0, supply_weeks).alias("weeks_of_supply"),
            when(on_hand.isNotNull(), clamp_negative_units(shortfall)).alias(
                "shortfall_units"
            ),
        )
    )


def risk_by_product(cover: DataFrame, high_risk_weeks: float = 4.0) -> DataFrame:
    """Count retailers per SKU by stockout risk. A surplus at one retailer does not offset a shortfall at another."""
    on_hand = col("on_hand")
    supply_weeks = col("weeks_of_supply")
    risk_conditions = {
        "uncounted": on_hand.isNull(),
        "out": on_hand == 0,
        "high_risk": supply_weeks < high_risk_weeks,
        "low_risk": supply_weeks.isNotNull(),
        "covered": lit(True),
    }
    risk_level = coalesce(
        *(when(condition, level) for level, condition in risk_conditions.items())
    )
    return (
        cover.withColumn("level", risk_level)
        .groupBy("sku")
        .agg(
            count("*").alias("series_count"),
            *(
                count_if(col("level") == level).alias(f"{level}_series")
                for level in risk_conditions
            ),
            coalesce(F.sum("shortfall_units"), lit(0)).alias("shortfall_units"),
        )
    )


def compute_weekly_requirements(forecast: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute demand and requirements net of stock per SKU and week, for retailers with a stock count."""
    demand = col("demand")
    cumulative_shortfall = F.sum(demand).over(
        Window.partitionBy(*SERIES_KEY).orderBy("step")
    ) - col("on_hand")
    return (
        forecast.withColumn(
            "demand", clamp_negative_units(round_units(col("predicted")))
        )
        .join(stock, SERIES_KEY)
        .withColumn("needed", least(demand, clamp_negative_units(cumulative_shortfall)))
        .groupBy("sku", "step", "week_end")
        .agg(
            count("*").alias("counted_series"),
            count_if(col("needed") > 0).alias("short_series"),
            F.sum(demand).alias("demand_units"),
            F.sum("needed").alias("needed_units"),
        )
    )


def lead_days(terms: DataFrame, max_lead_days: int = 365) -> DataFrame:
    """Return each retailer's latest valid lead time, ignoring negatives and placeholders above `max_lead_days`."""
    valid_terms = terms.filter(col("lead_days").between(0, max_lead_days))
    return valid_terms.groupBy("customer").agg(
        max_by("lead_days", "term_seq").alias("lead_days")
    )


def compute_scheduled_receipts(orders: DataFrame, origin: Column) -> DataFrame:
    """Sum units on order per series and forecast week. Overdue orders fall in week 1; undated ones are excluded."""
    step = greatest(ceil(datediff("due_on", origin) / 7), lit(1)).alias("step")
    valid_orders = orders.filter(col("due_on").isNotNull() & (col("units") > 0))
    return valid_orders.groupBy(*SERIES_KEY, step).agg(F.sum("units").alias("arriving"))


def plan_replenishment_orders(
    forecast: DataFrame, stock: DataFrame, receipts: DataFrame, lead_times: DataFrame
) -> DataFrame:
    """Plan the minimum just-in-time orders that avoid shortages in every forecast week, for series with a stock count."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("step")
    net_demand = clamp_negative_units(round_units(col("predicted"))) - zeroifnull(
        "arriving"
    )
    requirements = (
        forecast.join(stock, SERIES_KEY)
        .join(receipts, [*SERIES_KEY, "step"], "left")
        .withColumn(
            "deficit",
            clamp_negative_units(
                F.sum(net_demand).over(series_window) - col("on_hand")
            ),
        )
        .withColumn("ordered", F.max("deficit").over(series_window))
        .withColumn(
            "order_units", col("ordered") - lag("ordered", 1, 0).over(series_window)
        )
        .filter(col("order_units") > 0)
    )
    deadline = date_sub("week_end", col("lead_days") + 6)
    orders = lookup_join(
        checkpoint(requirements), lead_times, ["customer"], "left", spread_by=["sku"]
    )
    too_late = (deadline <= col("origin")).alias("too_late")
    return orders.select(
        *SERIES_KEY,
        "step",
        "week_end",
        "order_units",
        "lead_days",
        deadline.alias("order_by"),
        too_late,
    )
