"""Mix sources to target weights, by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is first repeated in full epochs. Its remaining word budget goes to the documents with the smallest
sampling keys, where a key is an exponential variate divided by the document's quality weight.
Everything uses the DataFrame API, and only scalars are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.errors import OptionError
from shelfcast.llm.corpus import WORD_PATTERN, Corpus, text_or_empty
from shelfcast.llm.grouping import with_running_total
from shelfcast.llm.staging import ScratchDir, stage
from shelfcast.operators.lookups import lookup_join

MIN_QUALITY = 0.01


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    `weights` maps sources to weights; unlisted sources get 0. A sequence of weights is assigned round-robin to
    the sources in code point order, nulls last. The mix has `share` times the word count of the corpus. No source
    is repeated beyond `max_epochs`; its shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.share, self.max_epochs) < 0:
            raise OptionError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def text_quality(text: Column, word_count: Column) -> Column:
    """Return a quality weight of at most 1, penalizing texts under 50 words and high symbol-to-word ratios."""
    symbol_ratio = try_divide(regexp_count(text, lit(r"[!#$%&*<>|]+")), word_count)
    return least(word_count / 50, lit(1.0)) * (1 - symbol_ratio)


def plan_mix(
    docs_df: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Compute how many copies of each row of `docs_df` (`doc_id`, `source`, `text`) go into the mix.

    Returns `doc_id`, `size` (word count), `source_size`, `target` (the source's word budget), `taken` (words
    contributed to the mix), `source` and `copies`. Each source is within half a document of its target, and the
    result is deterministic.
    `quality` is an expression over `docs_df` and defaults to `text_quality`; null is treated as `MIN_QUALITY`.

    Null is treated as a separate source. A null or empty text has no words and gets no copies; long texts are not
    truncated. Rows with a duplicate or null `doc_id` are separate documents, and sampling key ties are broken by
    `doc_id`. Empty input returns no rows.
    """
    return _build_mix_plan(Corpus.of(docs_df), config, quality).drop("row")


def mix_sources(
    docs_df: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Return each row of `docs_df`, unchanged, as many times as `plan_mix` specifies."""
    corpus = Corpus.of(docs_df)
    return corpus.with_copies(_build_mix_plan(corpus, config, quality))


def _build_mix_plan(
    corpus: Corpus, config: MixConfig, quality: Column | None
) -> DataFrame:
    size = col("size")
    source_size = col("source_size")
    target = col("target")
    with ScratchDir(corpus.docs.sparkSession, "mixing") as scratch:
        keyed_df = scratch.stage(_generate_sampling_keys(corpus, quality, config.seed))
        sources_df = scratch.stage(
            keyed_df.groupBy("origin").agg(F.sum(size).alias("source_size"))
        )
        targets_df = _compute_source_targets(
            scratch.stage(_assign_source_weights(sources_df, config.weights, scratch)),
            config,
        )
        cumulative_df = with_running_total(
            keyed_df, col("origin.source"), ["key", "row"], size, "ahead", scratch
        )
        cumulative_df = lookup_join(
            cumulative_df, targets_df, ["origin"], "inner", spread_by=["row"]
        )

        epochs = floor(target / source_size)
        is_sampled = col("ahead") + size / 2 <= target - epochs * source_size
        copies = when(size > 0, epochs + is_sampled.cast("long")).otherwise(0)
        output_cols = [
            size,
            source_size,
            target,
            (copies * size).alias("taken"),
            "origin.source",
            copies.alias("copies"),
        ]
        return stage(cumulative_df.select("row", "doc_id", *output_cols), "mix-plan")


def _generate_sampling_keys(
    corpus: Corpus, quality: Column | None, seed: int
) -> DataFrame:
    """Compute a sampling key per document. The source is wrapped in an `origin` struct to make joins null-safe."""
    docs_df = corpus.select(
        "doc_id",
        struct(col("source").cast("string").alias("source")).alias("origin"),
        text_or_empty().alias("text"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        *([] if quality is None else [quality.cast("double").alias("quality")]),
    )
    weight = (
        text_quality(col("text"), col("size"))
        if quality is None
        else nanvl("quality", lit(0.0))
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    sampling_key = -log(uniform) / greatest(weight, lit(MIN_QUALITY))
    return docs_df.select("row", "doc_id", "origin", "size", sampling_key.alias("key"))


def _assign_source_weights(
    sources_df: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    scratch: ScratchDir,
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked_df = with_running_total(
        sources_df, lit(0), [asc_nulls_last("origin.source")], lit(1), "rank", scratch
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return ranked_df.withColumn(
        "weight", weight_array[(col("rank") % len(weights)).cast("int")]
    )


def _compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate word budgets by water-filling: raise words per unit weight until uncapped sources absorb the excess."""
    weight = col("weight")
    capacity = col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        (next_words_per_weight,) = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.select(
                "origin",
                "source_size",
                least(capacity, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight
