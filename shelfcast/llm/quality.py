"""Text quality filters evaluated as a short-circuit cascade.

Each rule's cost and selectivity are profiled on a sample. Rules are then ordered by rejections per second, and
evaluation stops at the first rule that rejects a text. Ordering reduces cost but never changes which texts are kept.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from shelfcast.llm.corpus import text_or_empty
from shelfcast.llm.words import split_batches, to_utf8_bytes

_SYMBOLS = b"#*$%&|<>"
_BATCH_BYTES = 4 << 20


class TextMetrics:
    """Quality metrics for a single text, computed lazily and cached."""

    def __init__(self, content: bytes):
        self.content = content
        self.words = content.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points across all words."""
        return len(b"".join(self.words).decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.content) - len(self.content.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return list(filter(bytes.strip, self.content.split(b"\n")))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))

    @cached_property
    def n_top_word(self) -> int:
        """Number of occurrences of the most frequent word."""
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_capital_words(self) -> int:
        """Number of uppercase words (at least one of A-Z and none of a-z)."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_lettered_words(self) -> int:
        """Number of words containing at least one Unicode letter."""
        return pc.match_substring_regex(
            pa.array(self.words, pa.binary()).view(pa.string()), r"\pL"
        ).true_count


Rules = Mapping[str, Callable[[TextMetrics], bool]]

# Each predicate returns True to reject a text. Most thresholds come from Rae et al. (2021), appendix A.
RULES: Rules = {
    "too_short": lambda metrics: metrics.n_words < 50,
    "repeated_phrases": lambda metrics: 100 * metrics.n_repeat_words
    > 50 * metrics.n_words,
    "repeated_lines": lambda metrics: 100 * metrics.n_dup_lines
    > 30 * len(metrics.lines),
    "one_word_dominates": lambda metrics: 100 * metrics.n_top_word
    > 30 * metrics.n_words,
    "odd_word_length": lambda metrics: not 3 * metrics.n_words
    <= metrics.word_chars
    <= 12 * metrics.n_words,
    "many_symbols": lambda metrics: 100 * metrics.n_symbols > 10 * metrics.n_words,
    "few_letters": lambda metrics: 100 * metrics.n_lettered_words
    < 80 * metrics.n_words,
    "shouting": lambda metrics: 100 * metrics.n_capital_words > 50 * metrics.n_words,
}


@dataclass(frozen=True)
class RuleProfile:
    """CPU time per rule and rejection counts per combination of rules, measured on a sample."""

    seconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]

    def cascade(self) -> list[str]:
        """Order the rules greedily by rejections per second on the texts not yet rejected."""
        pending, remaining, order = (
            sorted(self.seconds, key=self.seconds.get),
            dict(self.rejections),
            [],
        )

        def rejections_per_second(name: str) -> float:
            return sum(
                count for names, count in remaining.items() if name in names
            ) / max(self.seconds[name], 1e-9)

        while pending:
            order.append(max(pending, key=rejections_per_second))
            pending.remove(order[-1])
            remaining = {
                names: count
                for names, count in remaining.items()
                if order[-1] not in names
            }
        return order


def profile_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    measures: Sequence[str] = (),
    sample_size: int = 2000,
) -> RuleProfile:
    """Profile every rule on the executors, using a random sample of about `sample_size` texts.

    `measures` are reported for every text regardless, so their cost is excluded from the rule timings.
    """

    def profile_text(content: bytes) -> dict[str, list]:
        base_metrics = TextMetrics(content)
        failed_rules = []
        seconds = []
        for measure in measures:
            getattr(base_metrics, measure)
        for name, predicate in rules.items():
            metrics = copy(base_metrics)
            start_time = time.thread_time()
            if predicate(metrics):
                failed_rules.append(name)
            seconds.append(time.thread_time() - start_time)
        return {"rejecting": failed_rules, "seconds": seconds}

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"rejecting": pa.list_(pa.string()), "seconds": pa.list_(pa.float64())}
        )
        for batch in split_batches(batches, _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(
                [profile_text(content) for content in to_utf8_bytes(batch["text"])],
                schema,
            )

    sample = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    total_seconds = array(
        *(F.sum(col("seconds")[index]) for index in range(len(rules)))
    )
    profiled = sample.mapInArrow(
        profile_batches, "rejecting array<string>, seconds array<double>"
    )
    stats = (
        profiled.groupBy("rejecting")
        .agg(F.count("*").alias("texts"), total_seconds.alias("seconds"))
        .collect()
    )
    return RuleProfile(
        {
            name: sum(row.seconds[index] for row in stats)
            for index, name in enumerate(rules)
        },
        {frozenset(row.rejecting): row.texts for row in stats},
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Rules = RULES,
    measures: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Return `doc_id`, the `TextMetrics` values named in `measures`, `kept` and `rejected_by` for each row of `docs`.

    `rejected_by` is the first rule in the cascade to reject the text. If several rules match, it can vary between
    runs because the order depends on timings. Each row is evaluated independently and without truncation, so
    duplicate rows get identical results and a null `doc_id` stays null. Null text is treated as empty, which the
    default rules reject. Empty input returns no rows.
    """
    cascade = [
        (name, rules[name])
        for name in profile_rules(docs, rules, measures, sample_size).cascade()
    ]

    def evaluate_text(content: bytes) -> tuple:
        metrics = TextMetrics(content)
        reason = next((name for name, predicate in cascade if predicate(metrics)), None)
        return reason, *(getattr(metrics, measure) for measure in measures)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            reasons, *metric_values = zip(
                *map(evaluate_text, to_utf8_bytes(batch["text"]))
            )
            reasons = pa.array(reasons, pa.string())
            columns = [
                batch["doc_id"],
                *map(pa.array, metric_values),
                reasons.is_null(),
                reasons,
            ]
            yield pa.record_batch(columns, ["doc_id", *measures, "kept", "rejected_by"])

    fields = [f"{name} long" for name in ("doc_id", *measures)]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        evaluate_batches, ", ".join([*fields, "kept boolean", "rejected_by string"])
    )
