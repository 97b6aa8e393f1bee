"""Streaming ingestion of feeds and workbooks into the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfcast.operators.feeds import (
    MASTER_COLUMNS,
    ROW_KEY,
    get_accepted_rows,
    conform_feed,
    filter_dated_rows,
    get_rejected_rows,
    validate_feeds,
    union_feeds,
)
from shelfcast.operators.revisions import newest_report
from shelfcast.operators.workbooks import (
    load_log,
    assign_feed_ids,
    ingest_workbooks,
    workbook_master,
)
from shelfcast.plans.inputs import read_registry, read_senders
from shelfcast.schemas import FEED_WORKBOOKS, LAYOUTS, SERIES_WEEK_KEY, FeedLayout
from shelfcast.sources.storage import new_scratch_dir
from shelfcast.sources.tables import stream_table, stream_workbook_files
from shelfcast.sources.workbooks import to_feed_workbooks
from shelfcast.streaming.runner import TriggerConfig, run_stream
from shelfcast.streaming.sinks import AppendTable, IncrementalTable, append_batch

_WEEK_SCHEMA = "customer string, sku string, week_end date, units bigint"
_MASTER_SCHEMA = f"layout string, row_seq bigint, {_WEEK_SCHEMA}, fw int, month int, quarter int, year int, received_at timestamp"
_LATEST_WEEKS_SCHEMA = (
    f"{_WEEK_SCHEMA}, received_at timestamp, row_seq bigint, report_count bigint"
)
_LOAD_LOG_SCHEMA = (
    "file_id bigint, customer string, status string, loaded_rows bigint, loaded_units bigint, "
    "first_week_end date, last_week_end date"
)


def read_feed_stream(
    spark: SparkSession, feed_dir: str, pace: TriggerConfig, all_cells: bool = False
) -> DataFrame:
    """Read the three raw feeds as a single stream.

    Spark cannot prune columns through `foreachBatch`, so the long descriptive columns are read only with `all_cells`.
    """

    def read_layout_stream(layout: FeedLayout) -> DataFrame:
        raw_df = stream_table(spark, feed_dir, layout.table, pace.files_per_batch)
        return conform_feed(
            raw_df if all_cells else raw_df.drop(*layout.table.optional), layout
        )

    return union_feeds(map(read_layout_stream, LAYOUTS))


def clean_feed_batch(batch_df: DataFrame, data_dir: str) -> DataFrame:
    """Return a feed batch's cleaned, dated rows. Reloads the registry to pick up new retailers immediately."""
    return filter_dated_rows(
        get_accepted_rows(
            validate_feeds(batch_df, read_registry(batch_df.sparkSession, data_dir))
        )
    )


def stream_master_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Clean incoming feed rows, appending valid rows to `master` and rejected rows to `quarantine`.

    The master gets the same rows as `master_build`, each with its `received_at`, including all late arrivals.
    Both tables are plain Parquet, partitioned by batch. Returns the master.
    """
    output_dir = output_dir or new_scratch_dir(spark, "master-stream")
    master_table = AppendTable(spark, f"{output_dir}/master", _MASTER_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_feeds(
            batch_df, read_registry(batch_df.sparkSession, data_dir)
        )
        master_table.add(
            get_accepted_rows(validated_df).select(
                *ROW_KEY, *MASTER_COLUMNS, "received_at"
            ),
            batch_id,
        )
        append_batch(
            get_rejected_rows(validated_df), f"{output_dir}/quarantine", batch_id
        )

    run_stream(
        read_feed_stream(spark, data_dir, pace, all_cells=True),
        process_batch,
        output_dir,
        progress_dir,
        pace,
    )
    return master_table.read()


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    workbook_dir: str | None = None,
) -> DataFrame:
    """Parse incoming workbooks into `master` and `quarantine`, and return the `load_log` for all files.

    Streams from the `feed_workbooks` table, or from the xlsx files in `workbook_dir` with their `workbook_senders`.
    A file that fails to load has its status logged and does not block other files.
    """
    output_dir = output_dir or new_scratch_dir(spark, "workbook-stream")
    log_table = AppendTable(spark, f"{output_dir}/load_log", _LOAD_LOG_SCHEMA)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        if workbook_dir:
            files_df = assign_feed_ids(
                files_df, read_senders(files_df.sparkSession, data_dir)
            )
        file_status_df, validated_df = ingest_workbooks(
            files_df, read_registry(files_df.sparkSession, data_dir)
        )
        loaded_df = workbook_master(validated_df)
        append_batch(loaded_df, f"{output_dir}/master", batch_id)
        append_batch(
            get_rejected_rows(validated_df), f"{output_dir}/quarantine", batch_id
        )
        log_table.add(load_log(file_status_df, loaded_df), batch_id)

    if workbook_dir:
        workbooks_df = to_feed_workbooks(
            stream_workbook_files(spark, workbook_dir, pace.files_per_batch),
            workbook_dir,
        )
    else:
        workbooks_df = stream_table(
            spark, data_dir, FEED_WORKBOOKS, pace.files_per_batch
        )
    run_stream(workbooks_df, process_batch, output_dir, progress_dir, pace)
    return log_table.read()


def _merge_latest_reports(reports: DataFrame) -> DataFrame:
    weeks_df = reports.groupBy(*SERIES_WEEK_KEY).agg(
        newest_report().alias("newest"), F.sum("report_count").alias("report_count")
    )
    return weeks_df.select(*SERIES_WEEK_KEY, "newest.*", "report_count")


def latest_weeks_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the table maintained by `stream_master_upsert`."""
    return IncrementalTable(
        spark, f"{output_dir}/latest_weeks", _LATEST_WEEKS_SCHEMA, _merge_latest_reports
    )


def stream_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert reports and corrections into `latest_weeks`, keeping the latest value for each series and week.

    The latest report is determined by `received_at`, not by processing order.
    """
    output_dir = output_dir or new_scratch_dir(spark, "upsert-stream")
    latest_table = latest_weeks_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_table.add(
            _merge_latest_reports(
                clean_feed_batch(batch_df, data_dir).withColumn("report_count", lit(1))
            ),
            batch_id,
        )

    run_stream(
        read_feed_stream(spark, data_dir, pace),
        process_batch,
        output_dir,
        progress_dir,
        pace,
    )
    return latest_table.read().select(
        *SERIES_WEEK_KEY, "units", "received_at", "report_count"
    )
