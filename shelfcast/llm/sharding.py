"""Partition documents into evenly sized shards, co-locating linked documents by balanced label propagation.

Follows Ugander and Backstrom (WSDM 2013). Linked documents start with a random, balanced assignment. Each round
proposes moving documents to the shard with most of their neighbours, and approves the highest-gain moves subject to
shard size limits. Unlinked documents are then assigned to even out the shard sizes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    floor,
    from_json,
    lit,
    log,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    stack,
    struct,
    when,
    xxhash64,
)

from shelfcast.errors import OptionError
from shelfcast.llm.corpus import Corpus, text_or_empty
from shelfcast.llm.grouping import (
    salted_join,
    salt_bitmask,
    with_group_aggregates,
    with_running_total,
)
from shelfcast.llm.staging import ScratchDir, stage
from shelfcast.operators.lookups import lookup_join

RECORD_OVERHEAD_BYTES = 8

# Moves with similar gain per byte between two shards are split into this many batches for approval.
_NUM_MOVE_BATCHES = 32
_MOVE_BATCH_KEY = ["rank", "shard", "target"]
_LINKED, _LARGE, _SMALL = range(3)


@dataclass(frozen=True)
class BalanceConfig:
    """Shard balancing settings. `slack` is the maximum relative deviation from the mean size that a move may cause.

    Propagation stops when no edges are cut, after two consecutive rounds with no approved moves (rounds alternate
    the move direction), or after `max_rounds`.
    """

    shards: int = 24
    slack: float = 0.01
    max_rounds: int = 20

    def __post_init__(self) -> None:
        if self.shards < 1 or min(self.slack, self.max_rounds) < 0:
            raise OptionError(
                "there must be at least one shard, and no setting may be negative"
            )


class MoveBatch(NamedTuple):
    """Moves that are approved or rejected together. A higher `rank` eliminates more cut edges per byte."""

    rank: int
    shard: int
    target: int
    size: int
    gain: int


def assign_shards(
    docs: DataFrame,
    links: DataFrame | None = None,
    balance: BalanceConfig = BalanceConfig(),
) -> DataFrame:
    """Return `doc_id`, `size` (UTF-8 bytes plus 8), `text_crc32`, `shard` and 0-based `slot` for each row of `docs`.

    Documents are linked if their texts are identical or their ids are paired in the two columns of `links`. Balance
    takes priority, so a group too large for one shard overflows into others. Each shard's slots follow `doc_id` order.

    Null text is treated as empty. Documents are never split, so shard sizes can differ by the size of the largest
    document. Rows with a duplicate or null `doc_id` each get their own slot; links to unknown or null ids are ignored.
    Ties are broken by hash, so results are deterministic. Empty input returns no rows.
    """
    size, text = col("size"), text_or_empty()
    metadata = Corpus.of(docs).select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("digest"),
    )
    with ScratchDir(docs.sparkSession, "sharding") as scratch:
        metadata = scratch.stage(metadata)
        edges = scratch.stage(_build_edges(metadata, links))
        (mean_doc_size,) = metadata.agg(avg(size)).first()
        degrees = edges.groupBy("row").agg(
            F.count("*").alias("degree"), salt_bitmask("neighbour").alias("salts")
        )
        nodes = metadata.join(degrees, "row", "left")
        tier = (
            when(col("degree") > 0, _LINKED)
            .when(size > lit(mean_doc_size), _LARGE)
            .otherwise(_SMALL)
        )
        nodes, hash_order = nodes.withColumn("tier", tier), [xxhash64("row"), "row"]
        nodes = scratch.stage(
            with_running_total(
                nodes, col("tier"), hash_order, size, "bytes_before", scratch
            )
        )
        tier_bytes = dict.fromkeys((_LINKED, _LARGE, _SMALL), 0) | dict(
            nodes.groupBy("tier").sum("size").collect()
        )

        def assign_tier(tier_id: int, loads: Sequence[int]) -> DataFrame:
            return nodes.filter(col("tier") == tier_id).withColumn(
                "shard", _assign_by_water_filling(loads, tier_bytes[tier_id])
            )

        mean_load = sum(tier_bytes.values()) / balance.shards
        load_bounds = (
            mean_load * (1 - balance.slack) - tier_bytes[_LARGE] - tier_bytes[_SMALL],
            mean_load * (1 + balance.slack),
        )
        assignments, loads = _propagate_labels(
            assign_tier(_LINKED, [0] * balance.shards),
            edges,
            load_bounds,
            balance,
            scratch,
        )
        assignments = assignments.unionByName(assign_tier(_LARGE, loads))
        assignments = assignments.unionByName(
            assign_tier(_SMALL, _collect_shard_loads(assignments, balance.shards))
        )

        assignments = assignments.select("row", "doc_id", "size", "text_crc32", "shard")
        with_slots = with_running_total(
            assignments, col("shard"), ["row"], lit(1), "slot", scratch
        )
        return stage(with_slots.drop("row"), "shards")


def _build_edges(metadata: DataFrame, links: DataFrame | None) -> DataFrame:
    """Build (`row`, `neighbour`) edges in both directions. Duplicate texts link to the first occurrence, not pairwise."""
    content_key = ["digest", "text_crc32", "size"]
    duplicates = with_group_aggregates(
        metadata,
        content_key,
        "row",
        having=col("n") > 1,
        n=F.count("*"),
        neighbour=F.min("row"),
    )
    pairs = duplicates.select("row", "neighbour")
    if links is not None:
        id_lookup = metadata.select("doc_id", "row")
        resolved = lookup_join(
            links.toDF("one", "other"),
            id_lookup.toDF("one", "row"),
            ["one"],
            "inner",
            spread_by=["other"],
        )
        resolved = lookup_join(
            resolved,
            id_lookup.toDF("other", "neighbour"),
            ["other"],
            "inner",
            spread_by=["row"],
        )
        pairs = pairs.union(resolved.select("row", "neighbour"))
    pairs = pairs.filter(col("row") != col("neighbour"))
    return pairs.select(
        stack(lit(2), "row", "neighbour", "neighbour", "row").alias("row", "neighbour")
    )


def _collect_shard_loads(assignments: DataFrame, n_shards: int) -> list[int]:
    totals = dict(assignments.groupBy("shard").sum("size").collect())
    return [totals.get(shard, 0) for shard in range(n_shards)]


def _assign_by_water_filling(loads: Sequence[int], total_bytes: int) -> Column:
    """Return each document's shard, distributing `total_bytes` so that the least loaded shards reach the same size."""
    target_load = min(
        (total_bytes + prefix_sum) / count
        for count, prefix_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    end_offsets = list(accumulate(max(target_load - load, 0.0) for load in loads))[:-1]
    midpoint = col("bytes_before") + col("size") / 2
    return F.size(
        F.filter(
            from_json(lit(json.dumps(end_offsets)), "array<double>"),
            lambda end: end <= midpoint,
        )
    )


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    load_bounds: tuple[float, float],
    balance: BalanceConfig,
    scratch: ScratchDir,
) -> tuple[DataFrame, list[int]]:
    """Return the linked documents' final assignments and the shard loads. A round costs one join and one staged table.

    Only per-batch totals are collected to the driver: at most shards^2 * 32 rows for each of about 20 gain buckets.
    """
    columns = assignments.columns
    loads = _collect_shard_loads(assignments, balance.shards)
    idle_rounds = 0
    for round_number in range(balance.max_rounds):
        proposals = scratch.stage(_propose_moves(assignments, edges, round_number))
        if not proposals.agg(F.sum("cut_links")).first()[0]:
            break
        batch_totals = (
            proposals.filter(col("gain") > 0)
            .groupBy("rank", "shard", "target")
            .sum("size", "gain")
            .collect()
        )
        approved, loads = approve_moves(
            [MoveBatch(*row) for row in batch_totals], loads, *load_bounds
        )
        approved_keys = pa.table(
            {
                name: pa.array([getattr(batch, name) for batch in approved], pa.int64())
                for name in _MOVE_BATCH_KEY
            }
        )
        approved_df = assignments.sparkSession.createDataFrame(
            approved_keys
        ).withColumn("moved_to", col("target").cast("int"))
        joined = proposals.join(broadcast(approved_df), _MOVE_BATCH_KEY, "left")
        assignments = joined.withColumn("shard", coalesce("moved_to", "shard")).select(
            columns
        )
        idle_rounds = 0 if approved else idle_rounds + 1
        if idle_rounds == 2:
            break
    return assignments, loads


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, round_number: int
) -> DataFrame:
    """Add each document's `cut_links`, the `target` shard with most of its neighbours, and the move's edge-cut `gain`.

    To prevent neighbours from swapping shards, a document moves only towards a higher-priority neighbour. High-degree
    nodes have higher priority in even rounds and lower in odd rounds, so if one endpoint is blocked, the other can move.
    To handle skew, their edges are salted and their votes are pre-aggregated before the shuffle.
    """
    row_hash = xxhash64(lit(round_number), "row")
    signed_degree = col("degree") * (-1 if round_number % 2 else 1)
    priority = shiftleft(signed_degree, 20) + shiftrightunsigned(row_hash, 44)
    neighbours = assignments.select("row", "shard", priority, "salts").toDF(
        "neighbour", "target", "standing", "salts"
    )
    edges_by_target = salted_join(
        edges, neighbours, ["neighbour"], "row", "salts"
    ).groupBy("row", "target")
    votes = edges_by_target.agg(
        F.count("*").alias("votes"), F.max("standing").alias("highest")
    ).join(assignments, "row")

    candidate = struct("votes", xxhash64("target", lit(round_number)), "target")
    best_candidate = F.max(when(col("highest") > priority, candidate))
    internal_degree = F.sum(
        when(col("target") == col("shard"), col("votes")).otherwise(0)
    )
    gain = best_candidate.votes - internal_degree
    return votes.groupBy(assignments.columns).agg(
        (col("degree") - internal_degree).alias("cut_links"),
        best_candidate.target.alias("target"),
        gain.alias("gain"),
        (
            floor(log(4.0, gain / col("size"))) * _NUM_MOVE_BATCHES
            + pmod(row_hash, lit(_NUM_MOVE_BATCHES))
        ).alias("rank"),
    )


def approve_moves(
    batches: Sequence[MoveBatch], loads: Sequence[int], min_load: float, max_load: float
) -> tuple[list[MoveBatch], list[int]]:
    """Return the approved batches and resulting loads. No shard leaves its bounds or moves further outside them.

    All batches start out approved, which allows swaps and cycles between full shards. Each out-of-bounds shard then
    reverts the lowest-ranked moves that caused the violation.
    """
    approved, new_loads = set(batches), list(loads)
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]
    for batch in sorted(batches, reverse=True):
        incoming[batch.target].append(batch)
        outgoing[batch.shard].append(batch)
        new_loads[batch.target] += batch.size
        new_loads[batch.shard] -= batch.size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while (
            not min(min_load, loads[shard])
            <= new_loads[shard]
            <= max(max_load, loads[shard])
        ):
            batch = (incoming if new_loads[shard] > loads[shard] else outgoing)[
                shard
            ].pop()
            if batch in approved:
                approved.remove(batch)
                new_loads[batch.target] -= batch.size
                new_loads[batch.shard] += batch.size
                pending_shards += [batch.shard, batch.target]
    return sorted(approved), new_loads
