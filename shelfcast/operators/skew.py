"""Mitigate data skew by distributing the rows of hot keys across tasks.

Aggregations need no special handling, because Spark partially aggregates before the shuffle. Window functions
and joins do (see `operators.lookups`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfcast.operators.ordering import number_rows
from shelfcast.sources.tasks import get_shuffle_partitions, spread

MAX_GROUP_ROWS_SETTING = "spark.shelfcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

SALT_COLUMN = "_salt"

# Caps the size of the broadcast hot key list. Any group left off the list holds less than a
# ten-thousandth of the table and is processed unsplit, with the same result.
MAX_HOT_GROUPS = 10_000

# Expected number of rows sampled from a group at the size threshold during hot key detection.
_SAMPLE_ROWS_AT_THRESHOLD = 200

# Splits are hash partitioned, so the load is only balanced if each task gets several.
_SPLITS_PER_TASK = 16

Order = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class UnsaltedGroups:
    """Window operations for groups that fit in a single task. Chained operations share one shuffle."""

    keys: Sequence[str]

    def look_back(
        self,
        df: DataFrame,
        order_by: Order,
        max_lag: int,
        window_columns: WindowColumns,
    ) -> DataFrame:
        """Add `window_columns` that read at most `max_lag` preceding rows within their group."""
        return df.withColumns(
            window_columns(Window.partitionBy(*self.keys).orderBy(*order_by))
        )

    def row_number(self, df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return df.withColumn(output_col, F.row_number().over(window).cast("long"))


@dataclass(frozen=True)
class SaltedGroups:
    """The `UnsaltedGroups` operations for a bounded number of groups that are too large for a single task."""

    keys: Sequence[str]
    max_rows: int

    def look_back(
        self,
        df: DataFrame,
        order_by: Order,
        max_lag: int,
        window_columns: WindowColumns,
    ) -> DataFrame:
        """Compute `window_columns` over consecutive chunks, each extended with the `max_lag` preceding rows."""
        numbered, total_rows = number_rows(df, [*self.keys, *order_by], "_position")
        chunk_size = min(
            max(total_rows // (get_shuffle_partitions(df) * _SPLITS_PER_TASK), max_lag),
            self.max_rows,
        )
        position = col("_position")
        primary_chunk = floor(position / chunk_size)
        last_chunk = floor((position + max_lag) / chunk_size)
        chunks = spread(
            numbered.withColumn("_piece", explode(sequence(primary_chunk, last_chunk))),
            "_piece",
        )
        return (
            chunks.withColumns(
                window_columns(
                    Window.partitionBy("_piece", *self.keys).orderBy(position)
                )
            )
            .filter(col("_piece") == primary_chunk)
            .drop("_position", "_piece")
        )

    def row_number(self, df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group by subtracting the group's offset from a global row number."""
        numbered = number_rows(df, [*self.keys, *order_by], output_col).rows
        group_starts = numbered.groupBy(*self.keys).agg(
            F.min(output_col).alias("_start")
        )
        return (
            numbered.join(broadcast(group_starts), list(self.keys))
            .withColumn(output_col, col(output_col) - col("_start") + 1)
            .drop("_start")
        )


GroupOperations = UnsaltedGroups | SaltedGroups


@dataclass(frozen=True)
class SkewAwareGroups:
    """A grouping by `keys` that handles hot keys, whose groups are too large for a single task, separately.

    `hot` holds each hot key's hash, which makes matching null-safe, and the number of tasks it needs.
    Classifying a key as hot only affects how the work is distributed, never the result.
    """

    keys: list[str]
    hot: DataFrame | None
    max_rows: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SkewAwareGroups:
        """Detect hot keys in `df` by estimating group sizes from a small sample of the key columns."""
        spark = df.sparkSession
        max_rows = int(
            spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
        )
        fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / max_rows)
        tasks_per_key = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*keys).alias("_key_hash"))
            .agg(ceil(count("*") / (max_rows * fraction)).alias("_tasks"))
        )
        hot_keys = (
            tasks_per_key.filter(col("_tasks") > 1)
            .orderBy(desc("_tasks"))
            .limit(MAX_HOT_GROUPS)
            .toArrow()
        )
        return cls(
            list(keys),
            spark.createDataFrame(hot_keys) if len(hot_keys) else None,
            max_rows,
        )

    def salted(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Add `SALT_COLUMN` as a join key, salting hot keys in `df` and replicating matching rows in `lookup_df`.

        The salt is a hash of the `spread_by` columns rather than a random number, so task retries are deterministic.
        """
        if self.hot is None:
            return df.withColumn(SALT_COLUMN, lit(0)), lookup_df.withColumn(
                SALT_COLUMN, lit(0)
            )
        num_salts = coalesce(col("_tasks") * _SPLITS_PER_TASK, lit(1))
        row_salt = pmod(xxhash64(*spread_by), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        return (
            self._match_hot(df, "left").select(
                *df.columns, row_salt.alias(SALT_COLUMN)
            ),
            self._match_hot(lookup_df, "left").select(
                *lookup_df.columns, all_salts.alias(SALT_COLUMN)
            ),
        )

    def route(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply `hot` to rows with hot keys and `ordinary` to the rest, then union the results."""
        if self.hot is None:
            return ordinary(df)
        return ordinary(self._match_hot(df, "left_anti")).unionByName(
            hot(self._match_hot(df, "left_semi"))
        )

    def shrink(self, df: DataFrame, aggregate: Transform) -> DataFrame:
        """Pre-aggregate hot groups so that each fits in a window partition, leaving other groups unchanged."""
        return self.route(df, lambda ordinary_df: ordinary_df, aggregate)

    def apply(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, GroupOperations], DataFrame],
    ) -> DataFrame:
        """Run `transform` with unsalted operations on ordinary groups and salted operations on hot groups."""
        return self.route(
            df,
            lambda ordinary_df: transform(ordinary_df, self.whole),
            lambda hot_df: transform(hot_df, self.split),
        )

    @property
    def whole(self) -> UnsaltedGroups:
        return UnsaltedGroups(self.keys)

    @property
    def split(self) -> SaltedGroups:
        return SaltedGroups(self.keys, self.max_rows)

    def _match_hot(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self.hot), xxhash64(*self.keys) == col("_key_hash"), how
        )
