"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import jobs
from shelfcast.llm.substrings import (
    _WINDOW_DTYPE,
    _find_duplicate_windows,
    deduplicate_substrings,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, read_sample_rows


def windows(words: list[bytes], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def deduplicate_by_brute_force(
    texts: list[str | None], length: int
) -> list[list[bytes]]:
    seen, deduplicated = set(), []
    for words in ((text or "").encode().split() for text in texts):
        removed_positions = set()
        for start, window in enumerate(windows(words, length)):
            if window in seen:
                removed_positions.update(range(start, start + length))
            seen.add(window)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


@pytest.mark.parametrize("length", [1, 7])
def test_removes_overlapping_duplicates_across_buckets_and_batches(
    spark, configure, length
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    texts = [
        " ".join(random.Random(n).choices("ab" if n % 3 else "abc", k=n % 25))
        for n in range(90)
    ]
    actual = sorted(
        deduplicate_substrings(
            documents(spark, texts), length, 2 * length, bucket_words=100
        ).collect()
    )
    assert [row.text.encode().split() for row in actual] == deduplicate_by_brute_force(
        texts, length
    )
    assert [row.n_words - row.n_removed for row in actual] == [
        len(row.text.split()) for row in actual
    ]
    window_counts = Counter(
        window for text in texts for window in windows(text.split(), 2 * length)
    )
    expected = [
        any(window_counts[window] > 1 for window in windows(text.split(), 2 * length))
        for text in texts
    ]
    assert [row.longest_repeat == 2 * length for row in actual] == expected


def test_min_duplicate_length_is_twenty_words_and_window_doubling_stops_at_longest_repeat(
    spark,
):
    short = prose("short", 19)
    exact = prose("exact", 20)
    long = prose("long", 170)
    texts = [
        f"{short} | {exact}",
        f"{short} and so on",
        f"Title\n\n{exact.replace(' ', '  ')} The\tend\n",
        long,
        long,
    ]
    actual = sorted(deduplicate_substrings(documents(spark, texts)).collect())
    assert [row.text for row in actual] == [
        texts[0],
        texts[1],
        "Title\n\nThe\tend\n",
        long,
        "",
    ]
    assert [row.removed for row in actual] == [[], [], [(1, 20)], [], [(0, 170)]]
    assert [row.longest_repeat for row in actual] == [20, 0, 20, 160, 160]


def test_partial_hash_collision_is_not_a_duplicate():
    first_occurrences, duplicates = _find_duplicate_windows(
        np.array(
            [(5, 1, 9, 0), (5, 2, 8, 0), (5, 1, 7, 3), (5, 1, 7, 1)], _WINDOW_DTYPE
        )
    )
    assert first_occurrences.tolist() == [(5, 2, 8, 0), (5, 1, 7, 1)]
    assert duplicates.tolist() == [(9, 0, True), (7, 3, True), (7, 1, False)]


def test_job_hashes_deduplicated_text(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"])
    expected = [
        (
            row["doc_id"],
            n_words := len(row["text"].encode().split()),
            n_words - len(retained_words),
            hashlib.sha256(b" ".join(retained_words)).hexdigest(),
        )
        for row, retained_words in zip(
            rows, deduplicate_by_brute_force([row["text"] for row in rows], 20)
        )
    ]
    assert (
        sorted(row[:4] for row in jobs.repeated_passages(spark, sample_dir).collect())
        == expected
    )


def test_edge_case_rows_keep_their_text_except_the_exact_duplicate(odd_docs):
    actual = Counter(row[:2] for row in deduplicate_substrings(odd_docs).collect())
    assert actual == Counter(
        {(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS} | {(5, "")}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert deduplicate_substrings(no_docs).collect() == []
