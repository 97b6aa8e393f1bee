"""Find benchmark items inside documents, verbatim or lightly edited.

The shingle at every word of every document is looked up in an index of the items' shingles. The index holds so many
of each item that no passage can reach the threshold without one of them (prefix filtering; Chaudhuri et al., 2006).
All passages around a hit are then scored by exact weighted-shingle similarity, so the result is that of comparing
every item with the passage at every word.

Everything here is DataFrame code. Documents are never shuffled: the index is broadcast, in as many measured parts
as its size requires, and only candidate passages leave the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from shelfcast.errors import OptionError
from shelfcast.llm.corpus import Corpus, text_or_empty
from shelfcast.llm.grouping import with_group_aggregates, with_running_total
from shelfcast.llm.staging import ScratchDir, with_join_hint, stage

# Tolerance so that floating-point error in weight sums does not prune a passage exactly at the threshold.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class ContaminationConfig:
    """Detection settings. A passage matches an item if their shingles' weighted Jaccard similarity reaches `threshold`.

    A passage can start at any word and has the item's length, truncated at the end of the document. All matching
    passages are found. Each index shard holds at most `max_index_rows` shingles plus those of one more item.
    """

    threshold: float = 0.5
    shingle_words: int = 3
    max_index_rows: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.max_index_rows) < 1
        ):
            raise OptionError(
                "the threshold must be above 0 and at most 1, and the sizes must be at least 1"
            )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, the maximum `similarity` (or 0) and `matches` for each document.

    `matches` lists each matched `item_id` with the `start` (word offset) and `similarity` of its best passage;
    ties go to the earliest passage. Words are runs of letters and digits, compared in lower case.

    Null or empty text is never flagged, and long text is not truncated. Items shorter than two words never match,
    and items with the same `item_id` (including null) count as one. Documents with a duplicate or null `doc_id`
    each get their own result. An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    corpus = Corpus.of(docs)
    matches = coalesce("matches", array())
    return (
        corpus.select("doc_id")
        .join(
            with_join_hint(_find_contamination_matches(corpus, benchmark, config)),
            "row",
            "left",
        )
        .select(
            "doc_id",
            (size(matches) > 0).alias("contaminated"),
            size(matches).cast("long").alias("n_items"),
            zeroifnull(array_max("matches.similarity")).alias("similarity"),
            matches.alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents that `detect_contamination` would flag, leaving other rows unchanged."""
    corpus = Corpus.of(docs)
    return corpus.without(_find_contamination_matches(corpus, benchmark, config))


def _find_contamination_matches(
    corpus: Corpus, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    docs = _tokenize_words(corpus.select("text"))
    word_count = size("words")
    with ScratchDir(corpus.docs.sparkSession, "decontamination") as scratch:
        items = _tokenize_words(benchmark.select("item_id", "text").distinct())
        items = items.withColumns(
            {"size": word_count, "width": least(word_count, lit(config.shingle_words))}
        )
        items = scratch.stage(items.withColumn("item", monotonically_increasing_id()))
        items = with_running_total(
            items, lit(0), ["item"], word_count, "words_before", scratch
        )
        items = scratch.stage(
            items.withColumn("part", floor(col("words_before") / config.max_index_rows))
        )
        profiles = scratch.stage(_weighted_shingles(items, config.threshold))

        match_dfs = [
            items.limit(0).selectExpr(
                "0L AS row", "item_id", "0 AS start", "0D AS similarity"
            )
        ]
        for shard_id, widths in (
            items.groupBy("part").agg(sort_array(collect_set("width"))).collect()
        ):
            shard_profiles = profiles.filter(col("part") == shard_id)
            candidates = _generate_candidates(
                docs, _build_inverted_index(shard_profiles, max(widths)), widths
            )
            match_dfs.append(
                scratch.stage(
                    _verify_candidates(candidates, shard_profiles, config.threshold)
                )
            )

        best_passage = F.max(
            struct("similarity", (-col("start")).alias("earliness"))
        ).alias("best")
        match = struct(
            "item_id", (-col("best.earliness")).alias("start"), "best.similarity"
        )
        best_matches = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("row", "item_id")
            .agg(best_passage)
        )
        return stage(
            best_matches.groupBy("row").agg(
                sort_array(collect_list(match)).alias("matches")
            ),
            "leaks",
        )


def _optimizer_barrier(value: Column) -> Column:
    """Explode a single-element array to stop the optimiser from inlining and re-evaluating `value` downstream."""
    return explode(array(value))


def _tokenize_words(df: DataFrame) -> DataFrame:
    """Replace `text` with a lowercase `words` array, dropping rows with fewer than two words."""
    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return (
        df.withColumn("words", _optimizer_barrier(words))
        .drop("text")
        .filter(size("words") > 1)
    )


def _shingles(words_col: str) -> Column:
    """Return all shingles of `width` consecutive words, in order."""
    starts = sequence(lit(1), greatest(size(words_col) - col("width") + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, col("width")), " ")
    )


def _shingle_hash(words: Column, start: Column, width: int) -> Column:
    """Hash up to `width` words, beginning at the 0-based index `start`."""
    return xxhash64(*(get(words, start + offset) for offset in range(width)))


def _weighted_shingles(items: DataFrame, threshold: float) -> DataFrame:
    """Return each item's distinct `shingles` and their `weights`: 1 if unique to the item, lower if more frequent.

    Down-weighting prevents matches on boilerplate shared by many benchmark questions. `total` is the item's total
    weight, and `needed` is the minimum weighted overlap that a passage requires to reach the threshold.
    """
    shingle = explode(array_distinct(_shingles("words"))).alias("shingle")
    item_cols = ["item", "item_id", "part", "size", "width"]
    exploded = items.select(*item_cols, xxhash64("words").alias("wording"), shingle)
    counts = with_group_aggregates(
        exploded, ["shingle"], "item", holders=count_distinct("wording")
    )
    weight = (1 / (1 + log("holders"))).alias("weight")
    grouped = counts.groupBy(*item_cols).agg(
        sort_array(collect_list(struct("shingle", weight))).alias("entries")
    )
    total_weight = aggregate(
        "entries.weight", lit(0.0), lambda acc, weight: acc + weight
    )
    min_overlap = total_weight * threshold * (1 - _ROUNDING_MARGIN)
    profiles = grouped.select(
        *item_cols, "entries.shingle", "entries.weight", total_weight, min_overlap
    )
    return profiles.toDF(*item_cols, "shingles", "weights", "total", "needed")


def _build_inverted_index(profiles: DataFrame, max_width: int) -> DataFrame:
    """Index each item's shingles by hash `key`, omitting the lowest-weight, shortest ones totalling under `needed`."""
    exploded = profiles.select(
        "item", "size", "width", "needed", inline(arrays_zip("shingles", "weights"))
    )
    weight_window = Window.partitionBy("item").orderBy(
        "weights", length("shingles"), "shingles"
    )
    prefix = exploded.withColumn("so_far", F.sum("weights").over(weight_window)).filter(
        "so_far >= needed"
    )
    return prefix.select(
        "item",
        "size",
        "width",
        _shingle_hash(split("shingles", " "), lit(0), max_width).alias("key"),
    )


def _generate_candidates(
    docs: DataFrame, inverted_index: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Extract candidate spans around index hits. Each `stretch` covers up to `size` passages from offset `first`."""
    words = col("words")
    position = col("at")
    item_size = col("size")
    positions = docs.withColumn("at", explode(sequence(lit(0), size(words) - 1)))
    probes = positions.withColumn(
        "key",
        explode(array(*(_shingle_hash(words, position, width) for width in widths))),
    )
    min_start = greatest(position + col("width") - item_size, lit(0))
    span_starts = sequence(min_start - min_start % item_size, position, item_size)
    hits = probes.join(broadcast(inverted_index), "key").withColumn(
        "first", explode(span_starts)
    )
    return hits.select(
        "row",
        "item",
        "first",
        F.slice(words, col("first") + 1, 2 * item_size - 1).alias("stretch"),
    )


def _verify_candidates(
    candidates: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate passages whose similarity reaches `threshold`. Shingles not in the item have weight 1."""
    item_size = col("size")
    offset = col("step")
    profiles = broadcast(profiles)
    # Weights are at most 1, so the overlap count is an upper bound that prunes false positives before the shuffle.
    may_match = size(array_intersect(_shingles("stretch"), "shingles")) >= col("needed")
    spans = (
        candidates.join(profiles, "item")
        .filter(may_match)
        .select(candidates.columns)
        .distinct()
    )

    # Dictionary-encode the shingles. The item's shingles come first, so their codes index into `weights`.
    encoded = spans.join(profiles, "item").withColumn(
        "seen", _optimizer_barrier(_shingles("stretch"))
    )
    encoded = encoded.withColumn(
        "known", _optimizer_barrier(concat("shingles", "seen"))
    )
    encoded = encoded.withColumn(
        "codes",
        _optimizer_barrier(
            transform("seen", lambda shingle: array_position("known", shingle))
        ),
    )

    passages = encoded.withColumn(
        "step", explode(sequence(lit(0), least(item_size, size("codes")) - 1))
    )
    passages = passages.withColumn(
        "own",
        array_distinct(F.slice("codes", offset + 1, item_size - col("width") + 1)),
    )
    passages = passages.withColumn(
        "common", sort_array(F.filter("own", lambda code: code <= size("weights")))
    )
    overlap = aggregate(
        "common",
        lit(0.0),
        lambda acc, code: acc + element_at("weights", code.cast("int")),
    )
    similarity = _optimizer_barrier(
        overlap / (col("total") + (size("own") - size("common")))
    ).alias("similarity")
    scored = passages.select(
        "row", "item_id", (col("first") + offset).alias("start"), similarity
    )
    return scored.filter(col("similarity") >= threshold)
