"""Join a large, skewed fact table with a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

from shelfcast.operators.skew import SALT_COLUMN, SkewAwareGroups
from shelfcast.sources.storage import checkpoint

MAX_BROADCAST_BYTES_CONF = "spark.shelfcast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Join on `keys` and the optional `where` condition. `lookup` must have few rows per key.

    The lookup is materialized and sized first. A small lookup is broadcast to avoid shuffling the facts.
    Otherwise a sort-merge join is used, with hot keys salted by the `spread_by` columns of `facts`.
    Leave `spread_by` empty if the keys cannot be skewed. `how` must be a left or inner join.
    """
    lookup = checkpoint(lookup)
    can_broadcast = fits_broadcast(lookup)
    if spread_by and not can_broadcast:
        facts, lookup = SkewAwareGroups.of(facts, keys).salted(facts, lookup, spread_by)
        keys = [*keys, SALT_COLUMN]
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    on = [col(key) == col(alias) for key, alias in key_aliases.items()]
    lookup = lookup.withColumnsRenamed(key_aliases).hint(
        "broadcast" if can_broadcast else "merge"
    )
    return facts.join(lookup, on if where is None else [*on, where], how).drop(
        SALT_COLUMN, *key_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and `df` fits the limit, estimating each value as 8 bytes plus its text."""
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = octet_length(struct("*").cast("string")) + 8 * len(df.columns)
    (total_bytes,) = df.agg(coalesce(F.sum(row_bytes), lit(0))).first()
    return total_bytes <= int(
        conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
