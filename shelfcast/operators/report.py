"""Build forecast reports for planners. Weekly units are rounded before summing, so totals match the values shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, max_by, min_by, struct, when

from shelfcast.functions.dates import week_labels
from shelfcast.functions.measures import round_units, sum_where
from shelfcast.operators.ordering import number_rows
from shelfcast.operators.scopes import aggregate_by_scope
from shelfcast.operators.skew import SkewAwareGroups
from shelfcast.schemas import HORIZON, SERIES_KEY, SERIES_WEEK_KEY


def week_columns(horizon: int) -> list[str]:
    return [f"week_{step:02d}" for step in range(1, horizon + 1)]


def round_forecast(forecast: DataFrame) -> DataFrame:
    """Replace `predicted` with `units`, rounded to whole numbers."""
    return forecast.withColumn("units", round_units(col("predicted"))).drop("predicted")


def pivot_forecast(forecast: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Pivot to one row per series, with a column per week and a total, in a single aggregation."""
    weekly_sums = (
        sum_where(col("step") == step, col("units")).alias(name)
        for step, name in enumerate(week_columns(horizon), 1)
    )
    return (
        round_forecast(forecast)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("week_end").alias("first_week_end"),
            *weekly_sums,
            F.sum("units").alias("total_forecast"),
        )
    )


def sort_report(wide_forecast: DataFrame) -> DataFrame:
    """Sort and number the rows by retailer ascending, then SKU descending."""
    return number_rows(wide_forecast, [asc("customer"), desc("sku")]).rows


def format_for_spreadsheet(report: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Format the report for export, with dates as week column headers and the total last."""
    names = week_columns(horizon)
    first_row = report.select("first_week_end").first()
    labels = week_labels(first_row.first_week_end, horizon) if first_row else names
    return report.select(
        *SERIES_KEY,
        *(col(n).alias(label) for n, label in zip(names, labels)),
        "total_forecast",
    )


def add_line_numbers(report: DataFrame, output_col: str) -> DataFrame:
    """Number each retailer's rows from 1 in report order."""
    return SkewAwareGroups.of(report, ["customer"]).apply(
        report, lambda df, groups: groups.row_number(df, [desc("sku")], output_col)
    )


def describe_workbooks(cells: DataFrame) -> DataFrame:
    """Summarize each exported workbook from its cells: retailer, row count, SKU and week ranges, and total."""
    header, text = col("header"), col("cell_text")
    sku_position = when(header == "sku", struct("sheet", "sheet_row"))
    week_position = when(
        ~header.isin(*SERIES_KEY, "total_forecast"), col("sheet_column")
    )
    summary = cells.groupBy("file_name").agg(
        F.max(when(header == "customer", text)).alias("customer"),
        count(sku_position).alias("sku_rows"),
        min_by(text, sku_position).alias("first_sku"),
        max_by(text, sku_position).alias("last_sku"),
        min_by(header, week_position).alias("first_label"),
        max_by(header, week_position).alias("last_label"),
        sum_where(header == "total_forecast", text.try_cast("long")).alias(
            "total_forecast"
        ),
    )
    return summary.select("customer", *summary.drop("customer").columns)


def rollup_forecast(forecast: DataFrame) -> DataFrame:
    """Compute weekly and cumulative forecast units per retailer, per SKU and overall."""
    totals = aggregate_by_scope(
        round_forecast(forecast),
        {"customer": "customer", "sku": "sku"},
        [count("*").alias("series_count"), F.sum("units").alias("forecast_units")],
        within=["step", "week_end"],
    )
    cumulative_window = Window.partitionBy("scope", "member").orderBy("step")
    return totals.withColumn(
        "cumulative_units", F.sum("forecast_units").over(cumulative_window)
    )


def compare_runs(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join two rounded forecasts on series and week, adding the revision where both have a value."""
    before = previous.select(*SERIES_WEEK_KEY, col("units").alias("previous_units"))
    after = current.select(*SERIES_WEEK_KEY, col("units").alias("current_units"))
    change = col("current_units") - col("previous_units")
    return before.join(after, SERIES_WEEK_KEY, "full").withColumn(
        "revision_units", change
    )
