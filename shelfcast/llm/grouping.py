"""Skew-resistant joins, group aggregates and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfcast.llm.staging import ScratchDir

_NUM_SALTS = 64


def _salt(salt_by: str) -> Column:
    return pmod(xxhash64(salt_by), lit(_NUM_SALTS)).cast("int")


def salt_bitmask(salt_by: str) -> Column:
    """Aggregate a group into a bitmask of the salts its rows get from hashing the `salt_by` column."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), _salt(salt_by)))


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    bitmask_col: str,
) -> DataFrame:
    """Join `df` to `groups_df`, which has one row per key and holds `salt_bitmask(salt_by)` in `bitmask_col`.

    Each group row is replicated only for the salts in use, so single-row groups add no overhead and hot keys
    need not be detected up front. Adaptive query execution splits any partition that is still skewed.
    """
    replicated_df = groups_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    replicated_df = replicated_df.filter(getbit(bitmask_col, "_salt") == 1).drop(
        bitmask_col
    )
    return (
        df.withColumn("_salt", _salt(salt_by))
        .join(replicated_df, [*keys, "_salt"])
        .drop("_salt")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy `having`. Keys must not be null.

    A window function would process each group in a single task. Instead, rows are partially aggregated before
    the shuffle and the results are joined back with a salted join.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups_df = df.groupBy(*keys).agg(salt_bitmask(salt_by).alias("_salts"), *agg_exprs)
    if having is not None:
        groups_df = groups_df.filter(having)
    return salted_join(df, groups_df, keys, salt_by, "_salts")


def with_running_total(
    df: DataFrame,
    group_by: Column,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Add the sum of `amount` over the preceding rows of each group. `order_by` must be unique within a group.

    Rows are range-partitioned evenly and summed within each partition, so the window over a whole group sees
    only one subtotal per partition. A null key is treated as a regular group.
    """
    ranged_df = df.withColumn("_group", group_by).repartitionByRange(
        "_group", *order_by
    )
    ranged_df = scratch.stage(
        ranged_df.withColumn(
            "_piece", struct("_group", spark_partition_id().alias("range"))
        )
    )

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    subtotals_df = ranged_df.groupBy("_piece").agg(F.sum(amount).alias("subtotal"))
    partition_offset = sum_preceding(
        col("subtotal"), Window.partitionBy("_piece._group").orderBy("_piece.range")
    )
    offsets_df = subtotals_df.select("_piece", partition_offset.alias("_offset"))
    running_total = col("_offset") + sum_preceding(
        amount, Window.partitionBy("_piece").orderBy(*order_by)
    )
    return (
        ranged_df.join(offsets_df, "_piece")
        .withColumn(output_col, running_total)
        .drop("_group", "_piece", "_offset")
    )
