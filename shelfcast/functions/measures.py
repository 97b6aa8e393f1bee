"""Arithmetic on units, prices and forecast errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    expm1,
    greatest,
    lit,
    log1p,
    rint,
    sqrt,
    try_divide,
    when,
)


def clamp_negative_units(units: Column) -> Column:
    """Clamp negative units to zero, since a week of net returns counts as zero demand."""
    return greatest(units, lit(0))


def discount_depth(map_price: Column, promo_price: Column) -> Column:
    """Return the discount as a fraction of `map_price`: negative for a rise, null if `map_price` is zero or null."""
    return try_divide(map_price - promo_price, map_price)


def log_target(units: Column) -> Column:
    """Return the training target ln(1 + units), which keeps best sellers from dominating the fit."""
    return log1p(units)


def inverse_log_target(prediction: Column) -> Column:
    """Convert a prediction back to units by inverting `log_target`."""
    return expm1(prediction)


def round_units(units: Column) -> Column:
    """Round to whole units, using half-even rounding to avoid an upward bias in totals."""
    return rint(units).cast("long")


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(error))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows that match `condition`, counting all other rows as zero."""
    return F.sum(when(condition, value).otherwise(0))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit `position` set. Bitmasks encode small sets that aggregate as fast as sums."""
    return call_function("shiftleft", lit(1).cast("long"), position)
