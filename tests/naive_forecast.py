"""Naive reference implementation of the recursive forecast, computed one series and one row at a time."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, timedelta
from statistics import fmean

from tests.compare import run_reference_sql
from tests.tables import read_rows


def predict(trees: list[dict], features: dict[str, float]) -> float:
    total = 0.0
    for tree in sorted(trees, key=lambda tree: tree["tree_id"]):
        node = tree["nodes"][0]
        while node["feature"]:
            node = tree["nodes"][
                node[
                    (
                        "low_child"
                        if features[node["feature"]] < node["threshold"]
                        else "high_child"
                    )
                ]
            ]
        total += node["leaf_value"]
    return math.expm1(total)


def compute_features(
    rows: list[dict], day: date, promo: int, discount: float
) -> dict[str, float]:
    rows = sorted(rows, key=lambda row: (row["week_end"] or date.max, row["row_seq"]))

    def get_lag_value(weeks: int, column: str) -> float:
        return next(
            (
                row[column]
                for row in rows
                if row["week_end"] == day - timedelta(weeks=weeks)
            ),
            0,
        )

    return {
        **dict.fromkeys(("week", "weekofyear"), day.isocalendar().week),
        **{
            "month": day.month,
            "quarter": math.ceil(day.month / 3),
            "year": day.year,
            "weekday": day.weekday(),
        },
        **{
            f"rolling_{size}": fmean(row["units"] for row in rows[-size:])
            for size in (2, 3, 4, 6, 12)
        },
        **{
            f"lag_{weeks}": get_lag_value(weeks, "units")
            for weeks in (1, 2, 3, 4, 6, 12)
        },
        **{f"promo_lag_{weeks}": get_lag_value(weeks, "promo") for weeks in (1, 2, 3)},
        **{"promo": promo, "discount": discount},
    }


def forecast(
    data_dir: str, horizon: int, discounts: Sequence[float] = ()
) -> dict[tuple[str, str], list[float]]:
    """Return predictions per (customer, SKU) series, applying `discounts` as promotions in the first forecast weeks."""
    trees = read_rows(data_dir, "saved_model")
    series = defaultdict(list)
    for row in run_reference_sql("promo_marking", data_dir).to_pylist():
        series[row["customer"], row["sku"]].append(row)
    origin = max(
        row["week_end"] or date.min for rows in series.values() for row in rows
    )
    forecasts = {
        key: [] for key, rows in series.items() if any(row["week_end"] for row in rows)
    }
    for key, predictions in forecasts.items():
        for step in range(horizon):
            day = origin + timedelta(weeks=step + 1)
            promo, discount = (
                (1, discounts[step]) if step < len(discounts) else (0, 0.0)
            )
            predictions.append(
                predict(trees, compute_features(series[key], day, promo, discount))
            )
            series[key].append(
                {
                    "week_end": day,
                    "row_seq": 0,
                    "units": predictions[-1],
                    "promo": promo,
                }
            )
    return forecasts
