"""Build, split and audit the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.measures import log_target
from shelfcast.operators import feature_audits
from shelfcast.operators.features import ROW_COLUMNS, add_history_features
from shelfcast.operators.splits import assign_folds, split_by_time
from shelfcast.plans.inputs import read_master_and_calendar, read_master, read_training
from shelfcast.schemas import FEATURES, HOLDOUT_WEEKS
from shelfcast.sources.storage import new_scratch_dir
from shelfcast.sources.tables import write_table


def training_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 22 calendar, sales and promotion features, keeping master rows with no missing features.

    Overwrites `training_table` under `output_dir` and returns the written table.
    """
    output_dir = output_dir or new_scratch_dir(spark, "training-table")
    return write_table(read_training(spark, data_dir), f"{output_dir}/training_table")


def series_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags and rolling means to all master rows, with nulls where the history is too short.

    `lag_k` is the units k rows earlier in the series and `rolling_n` is the mean of the previous n rows,
    regardless of their dates. Duplicate weeks count as separate rows, and null dates sort last.
    """
    return add_history_features(read_master(spark, data_dir))


def holdout_split(
    spark: SparkSession, data_dir: str, holdout_weeks: int = HOLDOUT_WEEKS
) -> DataFrame:
    """Label each training row as "train" or "holdout" by date and add the target column.

    `cutoff` is `holdout_weeks` before the table's latest date. All series share it, so holdout weeks cannot leak
    into training. The target, `log_units`, is ln(1 + units).
    """
    split = split_by_time(
        read_training(spark, data_dir).select(*ROW_COLUMNS), holdout_weeks
    )
    return split.labelled.withColumn("log_units", log_target(col("units")))


def cv_fold_assignment(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign a cross-validation fold to each row in the train split.

    `sort_position` orders rows by SKU, retailer and week, and the folds are contiguous blocks of nearly equal
    size. The assignment is deterministic, so hyperparameter searches are reproducible.
    """
    keys = read_training(spark, data_dir).select(
        "row_seq", "sku", "customer", "week_end"
    )
    return assign_folds(split_by_time(keys).train, folds)


def training_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the master rows excluded from training, by retailer and reason.

    Each of the `master_rows` falls into exactly one category: null date, `warmup_rows` (the first 12 rows of a
    series), on a promotion with no parseable discount, or kept.
    """
    return feature_audits.row_attrition(*read_master_and_calendar(spark, data_dir))


def lag_definition_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in lag features caused by gaps and duplicate weeks.

    For each retailer and `lag_size` k, compares the units k rows earlier (training) with the units k weeks earlier
    (forecasting, 0 if missing), over all dated rows with at least k preceding rows.
    """
    return feature_audits.compare_row_and_calendar_lags(read_master(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature before and after the holdout cutoff to detect drift and uninformative features.

    Returns one row per `split` and `feature` with its range, mean, standard deviation and correlation with
    ln(1 + units). The correlation is null for a constant feature.
    """
    training = read_training(spark, data_dir).select("week_end", "units", *FEATURES)
    return feature_audits.describe_features(split_by_time(training).labelled)
