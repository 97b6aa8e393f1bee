"""Build the master table from the weekly feeds and reconcile row counts and unit totals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, nullif

from shelfcast.operators import feed_audits
from shelfcast.operators.feeds import (
    MASTER_COLUMNS,
    ROW_KEY,
    get_accepted_rows,
    profile_merged_feeds,
    null_profile,
    get_rejected_rows,
)
from shelfcast.operators.guards import require_empty
from shelfcast.operators.ordering import to_master_history
from shelfcast.plans.inputs import ingest_feeds, read_valid_feed_rows, read_registry
from shelfcast.schemas import LAYOUTS, MASTER_HISTORY, TWO_CHANNEL
from shelfcast.sources.storage import new_scratch_dir
from shelfcast.sources.tables import table_path, write_table

logger = logging.getLogger(__name__)


def master_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge the three feed layouts into one cleaned sales table and return the written table.

    Overwrites `master`, `quarantine` (rejected rows with their reason), `null_profile` and
    `master_history.parquet` (the master rows in the training and forecasting schema) under `output_dir`.
    If `strict` is set, an unparseable date fails the job before anything is written.
    """
    output_dir = output_dir or new_scratch_dir(spark, "master")
    validated = ingest_feeds(spark, data_dir)
    rejected = get_rejected_rows(validated)
    if strict:
        bad_dates = rejected.filter(col("reason") == "bad_date").select(
            *ROW_KEY, "date_text"
        )
        require_empty(bad_dates, "the feeds hold unreadable dates")
    write_table(rejected, f"{output_dir}/quarantine")
    master = write_table(
        get_accepted_rows(validated).select(*ROW_KEY, *MASTER_COLUMNS),
        f"{output_dir}/master",
    )
    layout_order = array_position(
        lit(sorted(layout.name for layout in LAYOUTS)), col("layout")
    )
    write_table(
        to_master_history(master, layout_order, col("row_seq")),
        table_path(output_dir, MASTER_HISTORY),
    )
    profile = write_table(
        null_profile(master.select(*MASTER_COLUMNS)), f"{output_dir}/null_profile"
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "nulls per master column: %s",
            {row.column_name: row.null_count for row in profile.collect()},
        )
    return master


def csv_feed_rows(spark: SparkSession, data_dir: str, csv_dir: str) -> DataFrame:
    """Clean CSV feeds, keeping each row's item description.

    `csv_dir` contains one `<table>.csv` directory per feed. Only the registry is read from `data_dir`.
    """
    accepted = get_accepted_rows(ingest_feeds(spark, data_dir, csv_dir))
    item_text = nullif("item_text", lit("")).alias("item_text")
    return accepted.select(*ROW_KEY, "customer", "sku", "week_end", "units", item_text)


def master_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls each master column would contain, without writing the master table.

    Returns one row per column with `null_count` and `row_count`. Rows with a blank SKU are included, but all
    other rejected rows are excluded. Nulls can only come from rows with a missing date, so an increase suggests
    that a retailer has stopped sending dates.
    """
    return profile_merged_feeds(ingest_feeds(spark, data_dir))


def feed_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the feed rows excluded from the master table, with the rejection reason.

    Overwrites `quarantine` under `output_dir`, which retains all their fields so the rows can be corrected.
    """
    output_dir = output_dir or new_scratch_dir(spark, "rejected")
    quarantine = write_table(
        get_rejected_rows(ingest_feeds(spark, data_dir)), f"{output_dir}/quarantine"
    )
    return quarantine.select(*ROW_KEY, "feed_id", "sku", "date_text", "reason")


def feed_units_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each retailer's reported unit total with the master table.

    Returns one row per retailer. `zeroed_cells` counts unparseable values. `negative_rows` counts rows with net
    returns, whose `returned_units` the master table ignores. The remaining `positive_units` are split into
    `truncated_units` (dropped fractional parts) and `master_units`.
    """
    return feed_audits.reconcile_units(read_valid_feed_rows(spark, data_dir))


def feed_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retailers with late or missing feeds, since the forecast treats missing weeks as zero sales.

    Returns one row per registered retailer, including those with no dated rows. `late_rows` counts rows received
    more than a week after their week ended. `weeks_behind` is relative to the latest week across all retailers.
    """
    return feed_audits.delivery_status(
        read_valid_feed_rows(spark, data_dir), read_registry(spark, data_dir)
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of direct sales for retailers that report store and online sales separately.

    Reads the source feed because the master table sums the two channels. Sales are net of returns and not clipped
    at zero, so `direct_share` can fall outside [0, 1]. It is null for a month with no net sales.
    """
    return feed_audits.channel_shares(
        read_valid_feed_rows(spark, data_dir, [TWO_CHANNEL])
    )
