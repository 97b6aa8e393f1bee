"""Read inputs from a data directory and prepare them for the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from shelfcast.models.trees import TreeEnsemble, load_model
from shelfcast.operators.features import build_features
from shelfcast.operators.feeds import (
    get_accepted_rows,
    conform_feed,
    validate_feeds,
    union_feeds,
)
from shelfcast.operators.promotions import promo_interval_join, parse_promo_calendar
from shelfcast.operators.splits import TimeSplit, holdout_features, split_by_time
from shelfcast.operators.workbooks import assign_feed_ids
from shelfcast.schemas import (
    FEED_DATE_FORMATS,
    FEED_REGISTRY,
    FEED_WORKBOOKS,
    LAYOUTS,
    MASTER_HISTORY,
    PROMO_CALENDAR,
    SAVED_MODEL,
    WORKBOOK_SENDERS,
    FeedLayout,
)
from shelfcast.sources.tables import (
    find,
    resolve_table_path,
    read_path,
    read_table,
    table_path,
)
from shelfcast.sources.workbooks import to_feed_workbooks, read_workbook_files


def read_registry(
    spark: SparkSession, data_dir: str, date_formats_path: str | None = None
) -> DataFrame:
    """Read the feed registry, adding each feed's `date_formats` if a date formats table exists."""
    registry = read_table(spark, data_dir, FEED_REGISTRY)
    if path := date_formats_path or find(spark, data_dir, FEED_DATE_FORMATS):
        feed_formats = (
            read_path(spark, path, FEED_DATE_FORMATS).dropna().groupBy("feed_id")
        )
        return registry.join(
            feed_formats.agg(collect_set("date_format").alias("date_formats")),
            "feed_id",
            "left",
        )
    return registry


def ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    layouts: Sequence[FeedLayout] = LAYOUTS,
    files: DataFrame | None = None,
) -> DataFrame:
    """Read and validate all feed files, or only the given `files`. `feed_dir` defaults to `data_dir`."""
    feeds = (
        conform_feed(
            read_table(spark, feed_dir or data_dir, layout.table, files), layout
        )
        for layout in layouts
    )
    return validate_feeds(union_feeds(feeds), read_registry(spark, data_dir))


def get_registry_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the paths of the feed registry and, if present, the date formats and workbook senders tables."""
    optional_paths = (
        find(spark, data_dir, table) for table in (FEED_DATE_FORMATS, WORKBOOK_SENDERS)
    )
    return [
        resolve_table_path(spark, data_dir, FEED_REGISTRY),
        *filter(None, optional_paths),
    ]


def get_feed_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return [resolve_table_path(spark, data_dir, layout.table) for layout in LAYOUTS]


def read_valid_feed_rows(
    spark: SparkSession, data_dir: str, layouts: Sequence[FeedLayout] = LAYOUTS
) -> DataFrame:
    """Return the cleaned feed rows that pass validation for the master table."""
    return get_accepted_rows(ingest_feeds(spark, data_dir, layouts=layouts))


def read_senders(
    spark: SparkSession, data_dir: str, senders_path: str | None = None
) -> DataFrame:
    """Read the table that maps each workbook or workbook directory to its feed."""
    return read_path(
        spark,
        senders_path or resolve_table_path(spark, data_dir, WORKBOOK_SENDERS),
        WORKBOOK_SENDERS,
    )


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    senders_path: str | None = None,
) -> DataFrame:
    """Read `feed_workbooks`, or if `workbook_dir` is provided, read its xlsx files and assign their feed IDs."""
    if workbook_dir:
        files = to_feed_workbooks(
            read_workbook_files(spark, workbook_dir), workbook_dir
        )
        return assign_feed_ids(files, read_senders(spark, data_dir, senders_path))
    return read_table(spark, data_dir, FEED_WORKBOOKS)


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MASTER_HISTORY)


def read_raw_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the promotion calendar without parsing its string columns."""
    return read_table(spark, data_dir, PROMO_CALENDAR)


def read_calendar(
    spark: SparkSession, data_dir: str, calendar_path: str | None = None
) -> DataFrame:
    """Read and parse the promotion calendar at `calendar_path`, defaulting to the one in `data_dir`."""
    return parse_promo_calendar(
        read_path(
            spark,
            calendar_path or resolve_table_path(spark, data_dir, PROMO_CALENDAR),
            PROMO_CALENDAR,
        )
    )


def read_master_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the master table and the parsed calendar, which most operators take together."""
    return read_master(spark, data_dir), read_calendar(spark, data_dir)


def read_master_with_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master table and add each row's promotion flag and discount."""
    return promo_interval_join(*read_master_and_calendar(spark, data_dir))


def read_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the master table and the promotion calendar."""
    return build_features(*read_master_and_calendar(spark, data_dir))


def read_split(spark: SparkSession, data_dir: str, holdout_weeks: int) -> TimeSplit:
    """Split the training table by date, holding out the last `holdout_weeks` weeks."""
    return split_by_time(read_training(spark, data_dir), holdout_weeks)


def read_holdout(spark: SparkSession, data_dir: str, holdout_weeks: int) -> DataFrame:
    """Return only the last `holdout_weeks` weeks of the training table."""
    return holdout_features(*read_master_and_calendar(spark, data_dir), holdout_weeks)


def read_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> TreeEnsemble:
    """Load the model at `model_path`, defaulting to the one in `data_dir`."""
    return load_model(spark, model_path or table_path(data_dir, SAVED_MODEL))
