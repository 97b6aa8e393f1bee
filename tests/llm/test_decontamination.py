"""Test SimHash and the Hamming index against reference calculations, and contamination detection on injected items."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col

from shelfcast.llm import jobs
from shelfcast.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    detect_contamination,
)
from shelfcast.llm.simhash import HammingIndex, simhash, window_simhash
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def benchmark(spark, items):
    rows = [
        item if isinstance(item, tuple) else (item_id, item)
        for item_id, item in enumerate(items)
    ]
    return spark.createDataFrame(rows, "item_id long, text string")


def matches_by_brute_force(
    texts: list[str], items: list[str], config: ContaminationConfig
) -> list[list[tuple]]:
    """Find matches by comparing each benchmark item with the passage at every word offset of each text."""

    def get_shingles(words: list[str]) -> set[tuple]:
        width = min(config.shingle_words, len(words))
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    doc_freq = Counter(
        shingle for item in items for shingle in get_shingles(item.split())
    )
    matches_by_text = [[] for _ in texts]
    for item_id, item in enumerate(map(str.split, items)):
        weights = {
            shingle: 1 / (1 + math.log(doc_freq[shingle]))
            for shingle in get_shingles(item)
        }
        for matches, words in zip(matches_by_text, map(str.split, texts)):
            passages = (
                get_shingles(words[start : start + len(item)])
                for start in range(len(words))
            )
            scores = [
                sum(weights[key] for key in shingles & weights.keys())
                / (sum(weights.values()) + len(shingles - weights.keys()))
                for shingles in passages
            ]
            if max(scores) >= config.threshold:
                matches.append(
                    (item_id, scores.index(max(scores)), pytest.approx(max(scores)))
                )
    return matches_by_text


def test_simhash_equals_bitwise_majority(spark):
    arrays = [
        *np.random.default_rng(0).integers(-(2**63), 2**63, (5, 70)).tolist(),
        [-1] * 70,
        [0] * 70,
    ]
    df = spark.createDataFrame(
        [(array, 2) for array in arrays], "hashes array<long>, at int"
    )
    widths = (1, 7, 15, 63)
    window_cols = [
        window_simhash("hashes", "at", width).alias(f"of_{width}") for width in widths
    ]
    slice_cols = [simhash(F.slice("hashes", 3, width)) for width in widths]
    for hashes, *fingerprints in df.select(
        "hashes", *window_cols, *slice_cols
    ).collect():
        for width, fingerprint in zip(2 * widths, fingerprints):
            bit_counts = [
                sum(value >> bit & 1 for value in hashes[2 : 2 + width])
                for bit in range(64)
            ]
            assert fingerprint % 2**64 == sum(
                1 << bit for bit in range(64) if 2 * bit_counts[bit] > width
            )


@pytest.mark.parametrize(
    "index",
    [HammingIndex(7, 4), HammingIndex(9, 5), HammingIndex(3, 4), HammingIndex(8, 3)],
)
def test_fingerprints_within_hamming_radius_share_index_key(spark, index):
    rng = random.Random(0)
    bit_flips = [rng.sample(range(64), index.radius) for _ in range(500)]
    bit_flips += [
        [(shift + 64 * n // index.radius) % 64 for n in range(index.radius)]
        for shift in range(64)
    ]
    pairs = [
        (value := rng.getrandbits(64), value ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    ]
    pairs_df = spark.createDataFrame(
        [(a - 2**63, b - 2**63) for a, b in pairs], "a long, b long"
    )
    shares_key = arrays_overlap(
        index.stored_keys(col("a")), F.array(*index.probe_keys(col("b")))
    )
    assert pairs_df.filter(
        shares_key & index.within_radius(col("a"), col("b"))
    ).count() == len(bit_flips)


@pytest.mark.parametrize(
    "sizes, search",
    [
        ((2, 5, 200), ContaminationConfig()),
        (range(12, 70, 3), ContaminationConfig(max_index_rows=25_000)),
    ],
)
def test_detects_items_of_any_length_at_any_offset(spark, plans, sizes, search):
    items = [prose(f"item {size}", size) for size in sizes]
    cases = [
        (item_id, offset, suffix_len)
        for item_id in range(len(items))
        for offset in range(5)
        for suffix_len in (0, 9)
    ]
    texts = [
        f"{prose(offset, offset)} {items[item_id].upper().replace(' ', ', ')}! {prose(-1, suffix_len)}"
        for item_id, offset, suffix_len in cases
    ]
    actual = sorted(
        detect_contamination(
            documents(spark, texts), benchmark(spark, items), search
        ).collect()
    )
    assert [row.matches for row in actual] == [
        [(item_id, offset, 1.0)] for item_id, offset, _ in cases
    ]
    assert not [
        node
        for node in plans.operators()
        if "Python" in node["nodeName"] or "Arrow" in node["nodeName"]
    ]


def test_detects_edited_items_but_not_short_quotes_or_reordered_words(spark):
    items = [prose(f"item {n}", 30 + n % 20) for n in range(40)]
    substitutions = [replace_words(item, [n % 30]) for n, item in enumerate(items)]
    insertions = [item.replace(" ", " extra ", 1) for item in items]
    quotes = [" ".join(item.split()[5:14]) for item in items]
    reordered = [" ".join(item.split()[::-1]) for item in items]
    texts = [
        f"{prose(n, 40)} {text} {prose(-n, 40)}"
        for n, text in enumerate(substitutions + insertions + quotes + reordered, 1)
    ]
    flagged = [
        row.contaminated
        for row in sorted(
            detect_contamination(
                documents(spark, texts), benchmark(spark, items)
            ).collect()
        )
    ]
    assert sum(flagged[:80]) >= 76 and not any(flagged[80:])


@pytest.mark.parametrize(
    "search",
    [
        ContaminationConfig(),
        ContaminationConfig(threshold=0.3, shingle_words=4, max_index_rows=300),
    ],
)
def test_detection_matches_brute_force_for_edited_short_items(spark, search):
    # The items and their edited variants are synthetic test data.
    rng, texts = random.Random(0), []
    items = [prose(f"item {size}", size) for size in range(15, 33)]
    items += [
        f"{prose('opening', 12)} {prose(f'ending {n}', 4 + n)}" for n in range(3)
    ] + [f"{prose('loop', 4)} " * 5]
    for item in items:
        words = item.split()
        pos = rng.randrange(1, len(words))
        variants = [
            replace_words(item, rng.sample(range(len(words)), count))
            for count in (1, 1, 2, 2, 3, 4)
        ]
        variants += [
            " ".join([*words[:pos], *suffix])
            for suffix in (words[pos + 1 :], ["extra", *words[pos:]], [])
        ]
        texts += [
            f"{prose(1, rng.randrange(35))} {variant} {prose(2, rng.choice([0, 1, 20]))}"
            for variant in variants
        ]
    expected = matches_by_brute_force(texts, items, search)
    actual = sorted(
        detect_contamination(
            documents(spark, texts), benchmark(spark, items), search
        ).collect()
    )
    assert len(texts) / 2 < sum(map(bool, expected)) < len(texts)
    assert sum(row.contaminated for row in actual) == sum(map(bool, expected))
    assert [[tuple(match) for match in row.matches] for row in actual] == expected


def test_downweights_shingles_shared_across_items(spark):
    prefix = prose("instructions", 30)
    items = [f"{prefix} {prose(n, 10)}" for n in range(20)]
    docs_df = documents(
        spark, [f"{prefix} {prose('other', 10)}", replace_words(items[0], [39])]
    )
    boilerplate, leak = sorted(
        detect_contamination(docs_df, benchmark(spark, items)).collect()
    )
    shared_weight = 28 / (1 + math.log(20))
    assert not boilerplate.contaminated and leak.n_items == 1
    assert leak.similarity == pytest.approx((shared_weight + 9) / (shared_weight + 11))


def test_job_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(row: dict) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "

    items = [normalize(row) for row in read_sample_rows(sample_dir, "benchmark")]
    expected = {
        row["doc_id"]: sum(item in normalize(row) for item in items)
        for row in read_sample_rows(sample_dir)
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.n_items
        for row in jobs.benchmark_leaks(spark, sample_dir).collect()
    } == expected


def test_drop_contaminated_handles_edge_case_documents_and_items(spark, odd_docs):
    leaked = [
        EDGE_CASE_ROWS[3][1],
        prose("twice", 80),
        prose("one of two", 60),
        prose("no id", 90),
    ]
    suffixes = [" ".join(text.split()[-20:]) for text in leaked]
    items = [
        (1, None),
        (2, " ?! "),
        (3, suffixes[0]),
        (3, suffixes[0]),
        (3, suffixes[1]),
        (None, suffixes[2]),
        (4, suffixes[3]),
    ]
    clean_df = drop_contaminated(
        odd_docs, with_conflicting_columns(benchmark(spark, items))
    )
    assert clean_df.columns == odd_docs.columns
    assert Counter(row[:3] for row in clean_df.collect()) == Counter(
        row for row in EDGE_CASE_ROWS if row[1] not in leaked
    )


def test_empty_benchmark_flags_nothing_and_empty_corpus_returns_no_rows(
    spark, odd_docs, no_docs
):
    assert [
        row[1:]
        for row in detect_contamination(odd_docs, benchmark(spark, [])).collect()
    ] == [(False, 0, 0.0, [])] * len(EDGE_CASE_ROWS)
    assert (
        detect_contamination(no_docs, benchmark(spark, ["one two three"])).collect()
        == []
    )
