"""Predictors: callables that map a batch of features to predicted units.

A predictor takes one NumPy array per feature name and returns an array of units. It can be a fitted
`TreeEnsemble` or a simple formula such as `lambda f: 0.5 * f["lag_1"]`. Predictors run on Arrow batches
inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.schemas import FEATURES

Features = Mapping[str, np.ndarray]
Predictor = Callable[[Features], np.ndarray]


def from_log_model(predict: Callable[[np.ndarray], np.ndarray]) -> Predictor:
    """Wrap a third-party `predict` function that maps a feature matrix, in `FEATURES` order, to ln(1 + units)."""
    return lambda features: np.expm1(
        predict(np.column_stack([features[name] for name in FEATURES]))
    )


def recent_momentum(features: Features) -> np.ndarray:
    """Predict with a heuristic: average last week and the two-week mean, then add two units after a promotion."""
    return (
        0.5 * features["lag_1"]
        + 0.5 * features["rolling_2"]
        + 2 * features["promo_lag_1"]
    )


def as_doubles(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def predict_units(predictor: Predictor, features: Features) -> np.ndarray:
    """Call a predictor and return one double per row, broadcasting a scalar result if needed."""
    return np.full(len(features[FEATURES[0]]), predictor(features), dtype=np.float64)


def score(df: DataFrame, predictor: Predictor) -> DataFrame:
    """Add a `predicted` units column. Only the feature columns are sent from the JVM to Python."""

    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(
            predict_units(predictor, dict(zip(FEATURES, map(as_doubles, columns))))
        )

    return df.withColumn("predicted", arrow_udf(predict, "double")(*FEATURES))
