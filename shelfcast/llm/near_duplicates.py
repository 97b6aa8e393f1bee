"""Cluster near-duplicate documents using SetSketch and locality-sensitive hashing (LSH).

1. Convert each text to a set of word shingles and a sketch. Keep one representative of identical sets.
2. Bucket documents that match on a full band of registers. The best-connected document in a bucket is its
   leader, and all buckets with the same leader form a neighbourhood.
3. Split neighbourhoods into blocks of bounded size. Within a block, pairs that share a band are prefiltered by the
   joint likelihood of their registers and then verified on their full sets. Already connected pairs are skipped,
   and each task emits only one label per document.
4. Compare documents that are not yet connected to their leader with the other blocks too, so no edge is lost.

A cluster of near duplicates therefore costs one comparison per member, regardless of its size. Only step 4 is
superlinear, in the number of documents that resemble a large cluster without belonging to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.errors import OptionError
from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import Corpus, text_or_empty
from shelfcast.llm.grouping import salted_join, salt_bitmask, with_group_aggregates
from shelfcast.llm.setsketch import REGISTER_DTYPE, SketchComparison, build_sketches
from shelfcast.llm.staging import ScratchDir, with_join_hint, stage
from shelfcast.llm.words import (
    WordSpans,
    mix,
    concat_ranges,
    run_starts,
    split_batches,
    to_utf8_bytes,
    window_hashes,
)
from shelfcast.sources.tasks import get_shuffle_partitions

_BATCH_BYTES = 256 << 10
# Fixed per-document overhead in a block's weight, added to the document's shingle count.
_MEMBER_WEIGHT = 256
_MIN_BLOCK_WEIGHT = 100 * _MEMBER_WEIGHT
_LARGE_BUCKET_THRESHOLD = 8
_PREFILTER_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size and LSH banding parameters for near-duplicate detection.

    The default bands miss a pair at the threshold about twice in a million, and one at 0.8 once in 200 million.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_registers: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_registers) < 1
        ):
            raise OptionError(
                "the threshold must be above 0 and at most 1, and the sizes must be at least 1"
            )

    def reached_by(
        self, intersection_size: Column | np.ndarray, union_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def cluster_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept` for each input row.

    A document is represented by its distinct shingles after lower-casing A-Z; a text shorter than a shingle counts
    as one shingle. Two documents match if the Jaccard similarity of their full sets meets the threshold.

    Null texts and texts without words match nothing. One row per cluster is kept, even when rows or ids are
    duplicated. Null ids sort last, and a cluster with only null ids has a null `component_id`.
    Empty input returns no rows.
    """
    return _build_clusters(Corpus.of(docs_df), config, block_shingles).drop("row")


def drop_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return the rows of `docs_df` that `cluster_near_duplicates` flags as `kept`, unchanged."""
    corpus = Corpus.of(docs_df)
    return corpus.without(
        _build_clusters(corpus, config, block_shingles).filter(~col("kept"))
    )


def _build_clusters(
    corpus: Corpus, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    texts_df = corpus.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    with ScratchDir(texts_df.sparkSession, "near-duplicates") as scratch:
        sketches_df = scratch.stage(_compute_sketches(texts_df, config))
        exact_groups_df = with_group_aggregates(
            sketches_df, ["digest"], "row", node=F.min("row"), salts=salt_bitmask("row")
        )
        exact_groups_df = scratch.stage(exact_groups_df.drop("digest"))
        distinct_df = exact_groups_df.filter(
            (col("row") == col("node")) & (col("n_shingles") > 0)
        )

        buckets_df = scratch.stage(_find_candidate_buckets(distinct_df, config))
        candidates_df = scratch.stage(
            buckets_df.groupBy("row").agg(F.max("size").alias("largest_bucket"))
        )
        shingles_df = _with_shingles(
            texts_df.drop("doc_id").join(with_join_hint(candidates_df), "row"), config
        )
        shingles_df = scratch.stage(
            shingles_df.join(distinct_df.select("row", "registers"), "row")
        )

        members_df = scratch.stage(
            _build_neighbourhoods(
                _prune_large_buckets(buckets_df, shingles_df, config), scratch
            )
        )
        roots_df = connected_components(
            _find_duplicate_edges(
                members_df, shingles_df, config, block_shingles, scratch
            ),
            scratch,
        )
        return stage(_assign_components(exact_groups_df, roots_df), "groups")


def _assign_components(exact_groups_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Compute component ids on the representatives first, then propagate them to rows with identical shingle sets."""
    representatives_df = exact_groups_df.filter(col("row") == col("node")).select(
        "node", "doc_id", "salts"
    )
    nodes_df = representatives_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components_df = with_group_aggregates(
        nodes_df, ["root"], "node", component_id=F.min("doc_id")
    ).drop("doc_id")
    members_df = salted_join(
        exact_groups_df.drop("salts"), components_df, ["node"], "row", "salts"
    )
    return members_df.select(
        "row",
        "doc_id",
        "n_shingles",
        "component_id",
        (col("row") == col("root")).alias("kept"),
    )


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = WordSpans([text.lower() for text in texts])
    padding = shingle_words - 1
    # Pad each text with blank words so that a short text still produces one shingle.
    offsets = words.firsts + padding * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
    padded[concat_ranges(offsets, words.counts)] = words.hashes()
    hashes = window_hashes(padded, shingle_words)
    counts = np.maximum(words.counts - padding, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[offset : offset + count])
        for offset, count in zip(offsets.tolist(), counts.tolist())
    )
    return [doc_hashes[run_starts(doc_hashes)] for doc_hashes in sorted_hashes]


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit digest and registers of each shingle set. Each empty set gets a unique digest."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sets = shingle_sets(to_utf8_bytes(batch["text"]), config.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            registers = build_sketches(
                np.concatenate(sets), sizes, config.bands * config.band_registers
            )
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else row_id.tobytes()
                for shingles, row_id in zip(sets, batch["row"].to_numpy())
            ]
            columns = {
                "n_shingles": sizes,
                "digest": digests,
                "registers": [sketch.tobytes() for sketch in registers],
            }
            yield pa.record_batch(
                {"row": batch["row"], "doc_id": batch["doc_id"], **columns}
            )

    return texts_df.mapInArrow(
        sketch_batches,
        "row long, doc_id long, n_shingles long, digest binary, registers binary",
    )


def _with_shingles(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sets = [
                shingles.view(np.int64)
                for shingles in shingle_sets(
                    to_utf8_bytes(batch["text"]), config.shingle_words
                )
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(sets, pa.list_(pa.int64()))
            )

    return texts_df.mapInArrow(
        shingle_batches, f"{texts_df.drop('text').schema.toDDL()}, shingles array<long>"
    )


def _find_candidate_buckets(
    sketches_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `row`, `n_shingles`, `bucket` and bucket `size` for LSH buckets with more than one document."""
    band = col("band")
    band_bytes = config.band_registers * REGISTER_DTYPE.itemsize
    bucket = xxhash64(
        band, substring("registers", band * band_bytes + 1, lit(band_bytes))
    )
    bands_df = sketches_df.withColumn(
        "band", explode(sequence(lit(0), lit(config.bands - 1)))
    )
    bands_df = bands_df.select("row", "n_shingles", bucket.alias("bucket"))
    return with_group_aggregates(
        bands_df, ["bucket"], "row", having=col("size") > 1, size=F.count("*")
    )


def _prune_large_buckets(
    buckets_df: DataFrame, shingles_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Remove documents from large buckets if they share only some boilerplate with the other members.

    No matches are lost: a document cannot match there if too many of its shingles occur in no other document
    in a large bucket.
    """
    large_bucket_docs_df = shingles_df.filter(
        col("largest_bucket") > _LARGE_BUCKET_THRESHOLD
    )
    doc_frequencies = large_bucket_docs_df.select(
        "row", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_frequencies = doc_frequencies.agg(
        F.min("row").alias("row"), F.count("*").alias("owners")
    )
    unique_counts_df = (
        doc_frequencies.filter(col("owners") == 1)
        .groupBy("row")
        .agg(F.count("*").alias("private"))
    )
    can_match = config.reached_by(
        col("n_shingles") - zeroifnull("private"), col("n_shingles")
    )
    return (
        buckets_df.join(unique_counts_df, "row", "left")
        .filter(can_match | (col("size") <= _LARGE_BUCKET_THRESHOLD))
        .drop("private")
    )


def _build_neighbourhoods(buckets_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return `leader`, `row` and `weight` for the non-leader members of each leader's buckets.

    The original text of a near-duplicate cluster matches most of its copies in every band, so it is usually the leader.
    """
    scored_df = scratch.stage(
        buckets_df.withColumn("company", F.sum("size").over(Window.partitionBy("row")))
    )
    with_leader_df = with_group_aggregates(
        scored_df, ["bucket"], "row", best=F.max(struct("company", "row"))
    )
    members_df = with_leader_df.select(
        "best.row", "row", col("n_shingles") + _MEMBER_WEIGHT
    ).toDF("leader", "row", "weight")
    return members_df.filter(col("leader") != col("row")).distinct()


def _find_duplicate_edges(
    members_df: DataFrame,
    shingles_df: DataFrame,
    config: SimilarityConfig,
    block_shingles: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return edges that span the same connected components as all matching pairs within neighbourhoods."""
    leader, row, label, weight, block = map(
        col, ("leader", "row", "label", "weight", "block")
    )

    # Also cap blocks at the average weight per shuffle partition, so that a large cluster is spread across all tasks.
    weight_per_partition = (
        members_df.agg(F.sum(weight)).first()[0] or 0
    ) // get_shuffle_partitions(members_df)
    block_weight = min(block_shingles, max(weight_per_partition, _MIN_BLOCK_WEIGHT))

    def count_blocks(weights: Column) -> Column:
        return ceil(zeroifnull(F.sum(weights)) / block_weight)

    def label_tiles(assignments_df: DataFrame) -> DataFrame:
        """Merge labels per tile (block pair). A document is a `probe` to compare with the targets, a `target` or both."""

        def merge_labels(tile: pa.Table) -> pa.Table:
            return _merge_tile_labels(tile, config)

        tiles = assignments_df.join(
            shingles_df.select("row", "registers", "shingles"), "row"
        ).groupBy("leader", "first", "second")
        return scratch.stage(
            tiles.applyInArrow(
                merge_labels, "leader long, row long, label long, weight long"
            )
        )

    blocks_df = with_group_aggregates(
        members_df, ["leader"], "row", blocks=count_blocks(weight)
    )
    blocks_df = blocks_df.select(
        leader,
        pmod(xxhash64(row), "blocks").alias("first"),
        explode(array(leader, row)),
    )
    assignments_df = blocks_df.toDF("leader", "first", "row").distinct()
    both_roles = {"probe": lit(True), "target": lit(True)}
    within_block_df = label_tiles(
        assignments_df.withColumns({"second": col("first"), "label": row, **both_roles})
    )

    # Put documents not yet connected to their leader in the first blocks, and compare each of those with every block.
    is_unlinked = label != leader
    unlinked_blocks = col("open_blocks")
    blocks_df = with_group_aggregates(
        within_block_df.filter(row != leader),
        ["leader"],
        "row",
        having=(col("blocks") > 1) & (unlinked_blocks > 0),
        blocks=count_blocks(weight),
        open_blocks=count_blocks(when(is_unlinked, weight)),
        linked_blocks=count_blocks(when(~is_unlinked, weight)),
    )
    block_id = when(is_unlinked, pmod(xxhash64(row), unlinked_blocks))
    block_id = block_id.otherwise(
        unlinked_blocks + pmod(xxhash64(row), "linked_blocks")
    )
    partner_blocks = sequence(
        lit(0),
        unlinked_blocks + when(is_unlinked, col("linked_blocks")).otherwise(0) - 1,
    )
    assignments_df = blocks_df.select(
        leader,
        row,
        label,
        block_id.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tile = {"first": least(block, "partner"), "second": greatest(block, "partner")}
    cross_block_df = label_tiles(
        assignments_df.withColumns(
            {**tile, "probe": block == tile["first"], "target": block == tile["second"]}
        )
    )
    return within_block_df.union(cross_block_df).select(row, label)


def _merge_tile_labels(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Merge the labels of matching documents, using the leader's label if present and otherwise the smallest."""
    leader = tile["leader"][0].as_py()
    labels = tile["label"].to_numpy().copy()
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE
    ).reshape(len(tile), -1)
    hash_coefficients = mix(np.arange(1, config.band_registers + 1, dtype=np.uint64))
    band_hashes = registers.reshape(len(tile), config.bands, -1) @ hash_coefficients
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    encoded = sets.flatten().dictionary_encode()
    offsets = np.cumsum(sizes) - sizes
    shingle_ids = encoded.indices.to_numpy()

    is_pending = tile["target"].to_numpy().copy()
    probes = np.flatnonzero(tile["probe"].to_numpy())
    for probe in probes[np.argsort(labels[probes] != leader, kind="stable")]:
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[probe]))
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[probe]).any(axis=1)
        ]
        if len(candidates):
            comparison = SketchComparison(
                registers[probe], sizes[probe], registers[candidates], sizes[candidates]
            )
            candidates = candidates[
                comparison.may_reach(config.threshold, _PREFILTER_FALSE_NEGATIVE_RATE)
            ]
        if len(candidates):
            in_probe = np.zeros(len(encoded.dictionary), bool)
            in_probe[shingle_ids[offsets[probe] : offsets[probe] + sizes[probe]]] = True
            is_shared = in_probe[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            overlap = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            matches = candidates[
                config.reached_by(overlap, sizes[probe] + sizes[candidates] - overlap)
            ]
            labels_to_merge = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, labels_to_merge)] = (
                leader if leader in labels_to_merge else labels_to_merge.min()
            )
    return pa.table(
        {
            "leader": tile["leader"],
            "row": tile["row"],
            "label": labels,
            "weight": sizes + _MEMBER_WEIGHT,
        }
    )
