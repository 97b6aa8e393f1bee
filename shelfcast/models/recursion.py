"""Step a batch of series through the forecast horizon, each week feeding on the predictions before it.

A step needs the output of the one before, which no window function can express. Series do not need each
other, though, so the whole horizon is one pass over the state rows of `operators.forecast`, with no
shuffle and no job per week.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, struct

from shelfcast.errors import OptionError
from shelfcast.models.predictors import Features, Predictor, as_doubles, predict_units
from shelfcast.schemas import (
    FEATURE_TYPES,
    HORIZON,
    LOOKBACK,
    PROMO_LAGS,
    ROLLING_WINDOW_SIZES,
    SALES_LAGS,
    ddl,
)

STATE_COLUMNS = [
    "origin",
    "recent_units",
    "undated_rows",
    "units_by_week",
    "promo_by_week",
]


def forecast_path(
    predictor: Predictor,
    horizon: int = HORIZON,
    shown: Sequence[str] = (),
    plan: Column | None = None,
) -> Column:
    """An array with a struct for each future week: the `shown` features and the `predicted` units.

    `plan` is a struct of the arrays `promo` and `discount`, with an entry per future week. Where it is
    absent or null, no promotions are assumed.
    """
    if horizon < 1:
        raise OptionError("the horizon must be at least one week")
    if plan is None:
        plan = lit(None).cast("struct<promo array<int>, discount array<double>>")
    fields = {name: FEATURE_TYPES[name] for name in shown} | {"predicted": "double"}

    def walk(state: pa.Array) -> pa.Array:
        steps = list(_steps(state, predictor, horizon))
        columns = [
            np.column_stack([step[name] for step in steps]).ravel() for name in fields
        ]
        starts = np.arange(len(state) + 1, dtype=np.int32) * horizon
        return pa.ListArray.from_arrays(
            starts, pa.StructArray.from_arrays(columns, list(fields))
        )

    state = struct(
        *STATE_COLUMNS, plan["promo"].alias("promo"), plan["discount"].alias("discount")
    )
    path = arrow_udf(walk, f"array<struct<{ddl(dict.fromkeys(fields, 'double'))}>>")(
        state
    )
    return path.cast(f"array<struct<{ddl(fields)}>>")


def _steps(
    state: pa.StructArray, predictor: Predictor, horizon: int
) -> Iterator[Features]:
    """Each week's features and prediction. Matrices have a column per series and the newest entry on top."""
    units = _to_padded_matrix(state.field("units_by_week"), max(SALES_LAGS))
    flags = _to_padded_matrix(state.field("promo_by_week"), max(PROMO_LAGS))
    recent = _to_padded_matrix(state.field("recent_units"), LOOKBACK)
    recent_rows = as_doubles(pc.list_value_length(state.field("recent_units")))
    promos, discounts = (
        _to_padded_matrix(state.field(name), horizon) for name in ("promo", "discount")
    )
    origins, origin_of_series = np.unique(
        state.field("origin").to_numpy(zero_copy_only=False), return_inverse=True
    )

    # Undated rows sort after every date, so a prediction takes its place just below them.
    below_undated = np.arange(LOOKBACK)[:, None] - as_doubles(
        state.field("undated_rows")
    )

    for step in range(horizon):
        calendar = _calendar_feature_arrays(
            pa.array(origins + np.timedelta64(7 * (step + 1), "D"))
        )
        sums = recent.cumsum(axis=0)
        features = {
            **{
                name: as_doubles(values)[origin_of_series]
                for name, values in calendar.items()
            },
            **{
                f"rolling_{n}": sums[n - 1] / np.minimum(recent_rows + step, n)
                for n in ROLLING_WINDOW_SIZES
            },
            **{f"lag_{lag}": units[lag - 1] for lag in SALES_LAGS},
            **{f"promo_lag_{lag}": flags[lag - 1] for lag in PROMO_LAGS},
            "promo": promos[step],
            "discount": discounts[step],
        }
        predicted = predict_units(predictor, features)
        yield features | {"predicted": predicted}
        units = np.vstack([predicted, units[:-1]])
        flags = np.vstack([promos[step], flags[:-1]])
        recent = np.select(
            [below_undated < 0, below_undated == 0],
            [recent, predicted],
            np.roll(recent, 1, axis=0),
        )


def _calendar_feature_arrays(days: pa.Array) -> dict[str, pa.Array]:
    return {
        "week": pc.iso_week(days),
        "month": pc.month(days),
        "quarter": pc.quarter(days),
        "year": pc.year(days),
        "weekofyear": pc.iso_week(days),
        "weekday": pc.day_of_week(days),
    }


def _to_padded_matrix(lists: pa.ListArray, height: int) -> np.ndarray:
    """Lists of at most `height` numbers as columns, filled up with zeros."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    matrix = np.zeros((height, len(lists)))
    matrix.T[np.arange(height) < lengths[:, None]] = as_doubles(lists.flatten())
    return matrix
