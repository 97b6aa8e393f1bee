"""Validate delivered workbooks and clean their rows using the same rules as the other feeds."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    nullif,
    sha2,
    substring_index,
    when,
)

from shelfcast.functions.cells import parse_serial_date
from shelfcast.operators.feeds import (
    MASTER_COLUMNS,
    get_accepted_rows,
    by_layout,
    validate_rows,
    parse_date_text,
)
from shelfcast.operators.guards import require_empty
from shelfcast.operators.lookups import lookup_join
from shelfcast.schemas import LAYOUTS, UNIT_COLUMNS, FeedLayout
from shelfcast.sources.storage import checkpoint
from shelfcast.sources.workbooks import get_column_header, scan_workbooks

ROW_KEY = ["file_id", "sheet_row"]

_FILE_STATUS_COLUMNS = [
    "file_id",
    "file_name",
    "customer",
    "status",
    "missing_headers",
    "data_rows",
]
_FEED_COLUMNS = sorted({name for layout in LAYOUTS for name in layout.needed_columns})


def _missing_headers(spark: SparkSession, layout: FeedLayout) -> Column:
    missing = (
        when(~array_contains("found", name), get_column_header(spark, name))
        for name in layout.needed_columns
    )
    return nullif(concat_ws(",", *missing), lit(""))


def assign_feed_ids(files: DataFrame, senders: DataFrame) -> DataFrame:
    """Look up each workbook's `feed_id` in `senders` by `file_name`, falling back to its top-level folder.

    The sender is never inferred: unmapped files get a null `feed_id`.
    """
    mappings = (
        senders.dropna()
        .select(btrim("file", lit("/")).alias("file"), "feed_id")
        .distinct()
    )
    require_empty(
        mappings.groupBy("file").count().filter(col("count") > 1),
        "workbooks are mapped to several feeds",
    )
    enriched_files = files.withColumn("folder", substring_index("file_name", "/", 1))
    for key in ("file_name", "folder"):
        enriched_files = lookup_join(
            enriched_files,
            mappings.toDF(key, f"{key}_feed"),
            [key],
            "left",
            spread_by=["file_id"],
        )
    return enriched_files.select(
        *files.columns, coalesce("file_name_feed", "folder_feed").alias("feed_id")
    )


def parse_workbooks(
    files: DataFrame, registry: DataFrame, headers_only: bool = False
) -> DataFrame:
    """Return the sheet rows of each workbook (see `scan_workbooks`), with its sender and `status`.

    Only files with status "ok" can be loaded. The others have no sender mapping ("unmapped"), are "unregistered"
    or "unreadable", or lack headers required by their layout ("missing_columns", listed in `missing_headers`).
    """
    senders = registry.drop("folder")
    enriched_files = lookup_join(
        files, senders, ["feed_id"], "left", spread_by=["file_id"]
    ).drop("received_at")
    is_registered = col("customer").isNotNull()
    status = (
        when(col("feed_id").isNull(), "unmapped")
        .when(~is_registered, "unregistered")
        .when(col("found").isNull(), "unreadable")
        .when(col("missing_headers").isNotNull(), "missing_columns")
        .otherwise("ok")
    )
    return (
        scan_workbooks(enriched_files, _FEED_COLUMNS, headers_only)
        .withColumn(
            "missing_headers",
            when(
                is_registered, by_layout(partial(_missing_headers, files.sparkSession))
            ),
        )
        .withColumns(
            {"status": status, "data_rows": when(is_registered, col("data_rows"))}
        )
    )


def get_file_statuses(parsed_rows: DataFrame) -> DataFrame:
    """Return one status row per workbook."""
    return parsed_rows.filter(col("sheet_row") == 1).select(*_FILE_STATUS_COLUMNS)


class WorkbookIngestResult(NamedTuple):
    """The status of every workbook and the row validation results for those that can be loaded."""

    verdicts: DataFrame
    screened: DataFrame


def ingest_workbooks(files: DataFrame, registry: DataFrame) -> WorkbookIngestResult:
    """Read each workbook once and validate its rows. Only numeric date cells are parsed as Excel serial dates."""
    date_cell = by_layout(lambda layout: col(layout.date_column))
    parsed_rows = parse_workbooks(files, registry).select(
        *_FILE_STATUS_COLUMNS,
        "sheet_row",
        *registry.drop("feed_id", "customer", "folder").columns,
        *(col(name)["text"].alias(name) for name in ("sku", *UNIT_COLUMNS)),
        date_cell["text"].alias("date_text"),
        when(date_cell["kind"] == "number", col("epoch")).alias("counted_from"),
    )
    checkpointed = checkpoint(parsed_rows)
    data_rows = checkpointed.filter((col("status") == "ok") & (col("sheet_row") > 1))
    date_text = col("date_text")
    epoch = col("counted_from")
    validated_rows = validate_rows(
        data_rows,
        when(epoch.isNull(), parse_date_text(data_rows)).otherwise(
            parse_serial_date(date_text, epoch)
        ),
    )
    return WorkbookIngestResult(
        get_file_statuses(checkpointed),
        validated_rows.drop("status", "missing_headers", "data_rows", "date_formats"),
    )


def workbook_master(validated_rows: DataFrame) -> DataFrame:
    """Return the accepted rows in the master schema, with the source file and sheet row for lineage."""
    return get_accepted_rows(validated_rows).select(*ROW_KEY, *MASTER_COLUMNS)


def load_log(file_statuses: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """Summarize the rows, units and date range loaded into the master from each workbook."""
    load_stats = loaded_rows.groupBy("file_id").agg(
        count("*").alias("loaded_rows"),
        F.sum("units").alias("loaded_units"),
        F.min("week_end").alias("first_week_end"),
        F.max("week_end").alias("last_week_end"),
    )
    log = file_statuses.select("file_id", "customer", "status").join(
        load_stats, "file_id", "left"
    )
    return log.fillna(0, ["loaded_rows", "loaded_units"])


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that are byte-for-byte duplicates of an earlier file, with the original's ID in `copy_of`.

    Only digests are shuffled, and heavily duplicated files do not cause skew.
    """
    digests = checkpoint(files.select("file_id", sha2("content", 256).alias("digest")))
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("copy_of"))
    matched = lookup_join(
        digests, originals, ["digest"], "inner", spread_by=["file_id"]
    )
    return matched.filter(col("file_id") > col("copy_of")).select("file_id", "copy_of")
