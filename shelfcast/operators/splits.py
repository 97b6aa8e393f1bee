"""Split the training table by time and into cross-validation folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfcast.functions.dates import date_literal, shift_weeks
from shelfcast.operators.features import build_features
from shelfcast.operators.ordering import get_date_range, number_rows, table_order
from shelfcast.operators.recency import prune_history
from shelfcast.schemas import HOLDOUT_WEEKS
from shelfcast.sources.storage import checkpoint, materialize_parquet


@dataclass(frozen=True)
class TimeSplit:
    """A train/holdout split, where `cutoff` is the last date included in the training set."""

    rows: DataFrame
    cutoff: Column

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("week_end") <= self.cutoff)

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter(col("week_end") > self.cutoff)

    @property
    def labelled(self) -> DataFrame:
        """All rows, with the `cutoff` date and a `split` label."""
        split_label = when(col("week_end") <= self.cutoff, "train").otherwise("holdout")
        return self.rows.withColumns({"cutoff": self.cutoff, "split": split_label})


def split_by_time(features: DataFrame, weeks: int = HOLDOUT_WEEKS) -> TimeSplit:
    """Hold out the last `weeks` weeks of a training table, with one cutoff for all series.

    The cutoff depends on the whole table, so the table is materialized to avoid computing it twice.
    """
    materialized = materialize_parquet(features, "training")
    return TimeSplit(
        materialized, shift_weeks(get_date_range(materialized).last, -weeks)
    )


def holdout_features(
    master: DataFrame, calendar: DataFrame, weeks: int = HOLDOUT_WEEKS
) -> DataFrame:
    """Return the holdout set of `split_by_time` without shuffling or materializing the full training history.

    The last complete feature row is almost always near the master's latest date, so twice the holdout period
    is usually enough history. Otherwise, this falls back to splitting the full table.
    """
    date_range = get_date_range(master)
    lower_bound = shift_weeks(date_range.last, -2 * weeks)
    recent_features = build_features(
        prune_history(master, lower_bound), calendar, date_range
    )
    recent_features = checkpoint(recent_features.filter(col("week_end") > lower_bound))
    cutoff = shift_weeks(F.max("week_end"), -weeks)
    (cutoff_date,) = recent_features.agg(when(cutoff >= lower_bound, cutoff)).first()
    if cutoff_date:
        return TimeSplit(recent_features, date_literal(cutoff_date)).holdout
    return split_by_time(build_features(master, calendar, date_range), weeks).holdout


def assign_folds(train: DataFrame, num_folds: int = 3) -> DataFrame:
    """Add `sort_position` in series order and a contiguous `fold`, with any remainder going to the first folds.

    Rows are sorted by SKU first, so each fold evaluates the model on unseen products.
    """
    numbered, total_rows = number_rows(train, table_order())
    fold_size, remainder = divmod(total_rows, num_folds)
    fold_ends = [
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    ]
    past_end_flags = ((col("sort_position") > end).cast("int") for end in fold_ends)
    return numbered.withColumn("fold", sum(past_end_flags, lit(0)))
