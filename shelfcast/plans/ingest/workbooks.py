"""Load retailers' xlsx workbooks.

Each job reads the `feed_workbooks` table, or the xlsx files under `workbook_dir` if provided. In the latter
case, the `workbook_senders` table maps each file or immediate subdirectory to its feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators.feeds import get_rejected_rows
from shelfcast.operators.ordering import to_master_history
from shelfcast.operators.workbooks import (
    get_file_statuses,
    parse_workbooks,
    find_duplicate_files,
    ingest_workbooks,
    workbook_master,
)
from shelfcast.plans.inputs import read_registry, read_workbooks
from shelfcast.schemas import MASTER_HISTORY
from shelfcast.sources.storage import new_scratch_dir
from shelfcast.sources.tables import table_path, write_table
from shelfcast.sources.workbooks import scan_cells


def master_build_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    senders_path: str | None = None,
    date_formats_path: str | None = None,
) -> DataFrame:
    """Build a master table from the cleaned workbook rows and return the written table.

    Overwrites `master`, `quarantine` (rejected rows), `skipped_workbooks` (files that failed to load, with the
    reason) and `master_history.parquet` (the master rows in the training and forecasting schema) under
    `output_dir`. Each file is parsed once for all four outputs. `senders_path` and `date_formats_path` override
    the `workbook_senders` and `feed_date_formats` tables in `data_dir`.
    """
    output_dir = output_dir or new_scratch_dir(spark, "workbook-master")
    files = read_workbooks(spark, data_dir, workbook_dir, senders_path)
    file_statuses, validated = ingest_workbooks(
        files, read_registry(spark, data_dir, date_formats_path)
    )
    write_table(
        file_statuses.filter(col("status") != "ok"), f"{output_dir}/skipped_workbooks"
    )
    write_table(get_rejected_rows(validated), f"{output_dir}/quarantine")
    master = write_table(workbook_master(validated), f"{output_dir}/master")
    write_table(
        to_master_history(master, col("file_id"), col("sheet_row")),
        table_path(output_dir, MASTER_HISTORY),
    )
    return master


def workbook_cell_scan(
    spark: SparkSession, data_dir: str, workbook_dir: str | None = None
) -> DataFrame:
    """Flatten each workbook's first sheet to one row per cell, for inspecting files with an unknown layout.

    Each cell below row 1 is returned with its position, column `header`, `kind` ("number", "error" or "text")
    and raw text, so a date may appear as an Excel serial number. Unreadable files are skipped.
    """
    files = read_workbooks(spark, data_dir, workbook_dir)
    return scan_cells(files.select("file_id", "content")).drop("sheet")


def workbook_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Report whether each workbook can be loaded and whether it is a byte-for-byte duplicate of an earlier file.

    Overwrites `workbook_validation` under `output_dir`.
    """
    output_dir = output_dir or new_scratch_dir(spark, "workbook-validation")
    files = read_workbooks(spark, data_dir, workbook_dir)
    file_statuses = get_file_statuses(
        parse_workbooks(files, read_registry(spark, data_dir), headers_only=True)
    )
    report = file_statuses.join(find_duplicate_files(files), "file_id", "left")
    return write_table(report, f"{output_dir}/workbook_validation").drop("file_name")
