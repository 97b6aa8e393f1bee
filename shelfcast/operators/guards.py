"""Data quality checks that fail a job before invalid data propagates downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.errors import DataQualityError

_MAX_EXAMPLES = 3


def require_empty(invalid_rows: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with a few example rows if `invalid_rows` is not empty."""
    examples = invalid_rows.take(_MAX_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, such as {'; '.join(str(row.asDict()) for row in examples)}"
        )
