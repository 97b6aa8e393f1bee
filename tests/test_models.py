"""Tests for models fitted on synthetic sales with a known signal, validated against NumPy and holdout weeks."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log1p

from shelfcast.errors import ModelError
from shelfcast.models.predictors import score
from shelfcast.models.trees import load_model
from shelfcast.plans.inputs import read_split
from shelfcast.plans.training.diagnostics import (
    holdout_residuals,
    permutation_importance,
)
from shelfcast.schemas import FEATURES, SAVED_MODEL
from tests.compare import run_reference_sql
from tests.tables import write_input_tables, values, week, write_rows

SERIES_COUNT, WEEKS = 20, 130


def make_synthetic_tables(holdout_factor=1):
    """Generate sales and promotions with per-series level and seasonality, and uplift proportional to discount."""
    rng = random.Random(3)
    sales, promotions = [], []
    for series_idx in range(SERIES_COUNT):
        sku, level = f"P{series_idx}", 5 * 1.2**series_idx
        for week_idx in range(WEEKS):
            discount_pct = rng.choice([0] * 8 + [20, 40])
            seasonality = math.exp(
                0.5 * math.sin(math.tau * (week_idx * 7 / 365.25 + series_idx / 7))
            )
            units = round(
                level * seasonality * (1 + 0.03 * discount_pct) * rng.uniform(0.9, 1.1)
            )
            sales.append(
                (
                    len(sales),
                    "shop",
                    sku,
                    week(week_idx),
                    units * (holdout_factor if week_idx >= WEEKS - 8 else 1),
                )
            )
            if discount_pct:
                promotions.append(
                    (
                        len(promotions),
                        sku,
                        f"{week(week_idx)}",
                        f"{week(week_idx)}",
                        "100",
                        f"{100 - discount_pct}",
                    )
                )
    return {"master_history": sales, "promo_calendar": promotions}


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("planted"), **make_synthetic_tables()
    )


@pytest.fixture(scope="module")
def split(spark, planted):
    return read_split(spark, planted, holdout_weeks=8)


def log_mse(df, prediction_col="predicted"):
    return df.agg(avg((log1p("units") - log1p(prediction_col)) ** 2)).first()[0]


def assert_same_predictions(model, predictor, features_df):
    scored_df = score(model.transform(features_df), predictor)
    assert (
        scored_df.agg(F.max(F.abs(log1p("predicted") - col("prediction")))).first()[0]
        < 1e-12
    )


LEAF = {"leaf_value": 1.0}


@pytest.mark.parametrize(
    ("nodes", "feature_order", "problem"),
    [
        (
            [
                {"feature": "price", "threshold": 1.0, "low_child": 1, "high_child": 2},
                LEAF,
                LEAF,
            ],
            None,
            "price",
        ),
        (
            [
                {"feature": "lag_1", "threshold": 1.0, "low_child": 1, "high_child": 0},
                LEAF,
            ],
            None,
            "not a tree",
        ),
        (
            [
                {"feature": "lag_1", "threshold": 1.0, "low_child": 1, "high_child": 2},
                LEAF,
            ],
            None,
            "not a tree",
        ),
        ([LEAF], FEATURES[::-1], "other features"),
    ],
    ids=["unknown feature", "loop", "missing node", "other order"],
)
def test_load_model_rejects_invalid_model(
    spark, tmp_path, nodes, feature_order, problem
):
    write_rows(tmp_path / "model", SAVED_MODEL, [(1, nodes, feature_order)])
    with pytest.raises(ModelError, match=problem):
        load_model(spark, str(tmp_path / "model"))


def test_permutation_importance_covers_every_holdout_row(spark, plans, odd_dir):
    full_model_metrics = max(
        run_reference_sql("error_by_tree_count", odd_dir).to_pylist(),
        key=lambda row: row["tree_count"],
    )
    metrics = values(permutation_importance(spark, odd_dir), "row_count", "rmse_log")
    assert (
        metrics
        == [
            pytest.approx(
                (full_model_metrics["row_count"], full_model_metrics["rmse_log"])
            )
        ]
        * 22
    )
    plans.assert_scalable()
