"""Diagnostics for a saved model, mostly on the holdout set. `model_path` defaults to the model in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.attribution import explain
from shelfcast.operators import evaluation
from shelfcast.operators.forecast import first_step_features, series_state
from shelfcast.plans.inputs import (
    read_master_and_calendar,
    read_holdout,
    read_model,
    read_training,
)
from shelfcast.schemas import HOLDOUT_WEEKS


def holdout_residuals(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    holdout_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Predict each holdout row from its actual history and compute the residual in units.

    `residual` is actual minus `predicted`, both unrounded. These are one-week-ahead errors. For errors over the
    full horizon, see `rolling_origin_backtest`.
    """
    model = read_model(spark, data_dir, model_path)
    return evaluation.residuals(read_holdout(spark, data_dir, holdout_weeks), model)


def holdout_accuracy(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    holdout_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Compute holdout error and bias metrics, overall and per retailer, SKU and week.

    `scope` is the aggregation level and `member` is the retailer, SKU or date. A positive `mean_residual` means
    that the model underpredicts. `weighted_error` is the absolute error divided by units sold.
    """
    return evaluation.accuracy(
        holdout_residuals(spark, data_dir, model_path, holdout_weeks)
    )


def residual_profile(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    holdout_weeks: int = HOLDOUT_WEEKS,
    bins: int = 20,
) -> DataFrame:
    """Bin residuals by predicted value, for a residual plot that shows bias or heteroscedasticity.

    The prediction range is divided into `bins` equal-width intervals. Returns the row count, means and residual
    spread for each non-empty bin.
    """
    return evaluation.bin_residuals(
        holdout_residuals(spark, data_dir, model_path, holdout_weeks), bins
    )


def error_by_tree_count(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    holdout_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Compute the holdout learning curve to show when adding trees stops reducing the error.

    Returns one row per `tree_count` n, with the error of the first n trees on the log scale and in units.
    """
    model = read_model(spark, data_dir, model_path)
    return evaluation.learning_curve(
        read_holdout(spark, data_dir, holdout_weeks), model
    )


def baseline_accuracy(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    holdout_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Compare the model with a naive baseline (last week's sales) and two moving averages for each retailer.

    Returns one row per retailer and `method`. A `relative_mae` below 1 outperforms the naive baseline.
    """
    model = read_model(spark, data_dir, model_path)
    return evaluation.against_simple_rules(
        read_holdout(spark, data_dir, holdout_weeks), model, "saved_model"
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    holdout_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Measure feature importance on the holdout set by permuting one feature at a time, without retraining.

    Returns one row per feature. `mse_increase` is the increase in mean squared log error after permutation, and
    is exactly 0 for a feature that the model does not use.
    """
    model = read_model(spark, data_dir, model_path)
    return evaluation.feature_reliance(
        read_holdout(spark, data_dir, holdout_weeks), model
    )


def forecast_drivers(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Decompose each series' forecast for next week into multiplicative feature contributions.

    Returns one row per series and feature. `base_units` is the model's average over the training table, and
    (1 + `base_units`) times the product of a series' 22 factors equals 1 + `predicted`. A feature that is not
    on any of the series' decision paths has a factor of 1.
    """
    next_week_features = first_step_features(
        series_state(*read_master_and_calendar(spark, data_dir))
    )
    return explain(
        next_week_features,
        read_model(spark, data_dir, model_path),
        read_training(spark, data_dir),
    )
