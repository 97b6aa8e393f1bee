"""Week arithmetic and calendar attributes, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    floor,
    lit,
    month,
    quarter,
    unix_date,
    unix_seconds,
    weekday,
    weekofyear,
    year,
)

_SUNDAY = 6
_SECONDS_PER_DAY = 86_400
_GRACE_DAYS = 7


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null if `day` is None."""
    return lit(day and day.isoformat()).cast("date")


def shift_weeks(day: Column, weeks: Column | int) -> Column:
    """Shift a date forward by `weeks` weeks, or backward if negative."""
    return date_add(day, weeks * 7)


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of weeks from `start` to `end`, rounded down."""
    return floor(datediff(end, start) / 7).cast("int")


def week_ending_sunday(day: Column) -> Column:
    """Return the Sunday on or after a date, to align retailers whose weeks end on different days."""
    return date_add(day, _SUNDAY - weekday(day))


def is_late_arrival(received_at: Column, week_end: Column) -> Column:
    """Check whether a report's UTC arrival date is more than a week after `week_end`."""
    received_day = floor(unix_seconds(received_at) / _SECONDS_PER_DAY)
    return received_day - unix_date(week_end) > _GRACE_DAYS


def master_calendar_columns(day: Column) -> dict[str, Column]:
    """Return the master table's calendar columns. `fw` is the ISO week, but `year` is the calendar year."""
    return {
        "fw": weekofyear(day),
        "month": month(day),
        "quarter": quarter(day),
        "year": year(day),
    }


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the model's six calendar features. Both week columns are the ISO week, and Monday is weekday 0."""
    return {
        "week": weekofyear(day),
        "month": month(day),
        "quarter": quarter(day),
        "year": year(day),
        "weekofyear": weekofyear(day),
        "weekday": weekday(day),
    }


def week_labels(first_week_end: date, num_weeks: int) -> list[str]:
    """Return report column headers (MM-dd-yy) for consecutive weeks, in date order."""
    return [
        f"{first_week_end + timedelta(weeks=offset):%m-%d-%y}"
        for offset in range(num_weeks)
    ]
