"""Aggregate metrics at multiple levels into one table using grouping sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping, lit, when


def aggregate_by_scope(
    df: DataFrame,
    scopes: Mapping[str, str],
    metrics: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `metrics` in one pass by each column in `scopes` (scope name to column) and overall.

    `scope` names the level and `member` is the column's value as a string; the grand total has scope "all"
    and an empty member. Every level is also grouped by the `within` columns.
    """
    grouping_sets = [[*within, column] for column in scopes.values()] + [list(within)]
    scope = coalesce(
        *(when(grouping(column) == 0, name) for name, column in scopes.items()),
        lit("all"),
    )
    member = coalesce(
        *(col(column).cast("string") for column in scopes.values()), lit("")
    )
    grouped = df.groupingSets(grouping_sets, *within, *scopes.values()).agg(
        scope.alias("scope"), *metrics
    )
    other_cols = (
        name for name in grouped.columns if name not in ("scope", *scopes.values())
    )
    return grouped.select("scope", member.alias("member"), *other_cols)
