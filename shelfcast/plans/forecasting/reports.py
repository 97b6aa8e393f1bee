"""Forecast reports for planners and retailers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.predictors import Predictor
from shelfcast.operators.forecast import forecast_weeks, series_state
from shelfcast.operators.report import (
    describe_workbooks,
    add_line_numbers,
    pivot_forecast,
    rollup_forecast,
    sort_report,
    format_for_spreadsheet,
)
from shelfcast.plans.forecasting.forecasts import recursive_forecast
from shelfcast.plans.inputs import read_master_and_calendar, read_model
from shelfcast.schemas import HORIZON
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.storage import checkpoint, new_scratch_dir
from shelfcast.sources.versioned import CommitLog
from shelfcast.sources.workbook_sink import read_back, write_workbooks
from shelfcast.sources.xlsx import MAX_SHEET_ROWS


def publish_report(
    master: DataFrame,
    calendar: DataFrame,
    predictor: Predictor,
    path: str,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast from `master`, overwrite the CSV report at `path` and return the report's numbered rows."""
    forecast = forecast_weeks(series_state(master, calendar), predictor, horizon)
    report = sort_report(pivot_forecast(forecast, horizon))
    write_csv(format_for_spreadsheet(report, horizon), path)
    return report


def forecast_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build the planning report: one row per retailer and SKU, with rounded weekly units and their total.

    Overwrites the CSV directory `report` under `output_dir`, which uses dates as the week column headers. The
    returned DataFrame names these columns `week_01` and so on, to keep its schema stable across runs.
    """
    output_dir = output_dir or new_scratch_dir(spark, "report")
    model = read_model(spark, data_dir, model_path)
    return publish_report(
        *read_master_and_calendar(spark, data_dir),
        model,
        f"{output_dir}/report",
        horizon,
    )


def report_workbooks_per_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    horizon: int = HORIZON,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write one xlsx workbook per retailer, containing only that retailer's report rows.

    Each run writes a new directory under `workbooks` in `output_dir` and commits it once all files have been read
    back; `get_published_workbooks_dir` returns the latest one. An interrupted run therefore publishes nothing,
    and retailers no longer in the report have no stale file. A new sheet starts every `sheet_rows` rows.
    Returns a manifest of the workbooks to send.
    """
    root_dir = f"{output_dir or new_scratch_dir(spark, 'report-workbooks')}/workbooks"
    run_id = f"run-{uuid.uuid4().hex}"
    commit_log = CommitLog(spark, f"{root_dir}/_commits")
    run_dir = f"{root_dir}/{run_id}"
    previous_commit = commit_log.latest()
    pivoted = checkpoint(
        pivot_forecast(
            recursive_forecast(spark, data_dir, model_path, horizon), horizon
        )
    )
    report_rows = add_line_numbers(format_for_spreadsheet(pivoted, horizon), "line")
    written_files = write_workbooks(
        report_rows, run_dir, "customer", "line", sheet_rows
    )
    manifest = checkpoint(describe_workbooks(read_back(written_files, run_dir)))
    commit_log.commit(previous_commit, folder=run_id)
    return manifest


def get_published_workbooks_dir(spark: SparkSession, output_dir: str) -> str | None:
    """Return the directory of the latest committed `report_workbooks_per_customer` run, or None."""
    run_id = CommitLog(spark, f"{output_dir}/workbooks/_commits").latest().get("folder")
    return run_id and f"{output_dir}/workbooks/{run_id}"


def forecast_rollup(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Roll up weekly forecast units by product, by retailer and overall.

    `scope` is "sku", "customer" or "all", and `member` identifies the product or retailer. Each series is rounded
    before aggregation, so the final `cumulative_units` match the report's totals.
    """
    return rollup_forecast(recursive_forecast(spark, data_dir, model_path, horizon))
