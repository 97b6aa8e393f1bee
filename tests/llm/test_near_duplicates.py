"""Tests for SetSketch estimators, and for near-duplicate clustering against an all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm import jobs
from shelfcast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from shelfcast.llm.setsketch import (
    SketchComparison,
    estimate_cardinality,
    merge,
    build_sketches,
)
from shelfcast.llm.words import mix
from tests.compare import assert_same_rows, run_reference_sql
from tests.llm.samples import EDGE_CASE_ROWS, documents, replace_words, prose


def sketches(*sets: range) -> np.ndarray:
    return build_sketches(
        mix(np.array([n for values in sets for n in values], np.uint64)),
        np.array(list(map(len, sets))),
        240,
    )


def groups_by_brute_force(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            roots[a] != roots[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [(n, len(shingles[n]), root, n == root) for n, root in enumerate(roots)]


def test_sketches_are_mergeable_and_independent_of_batching():
    first, second, union, empty = sketches(
        range(1), range(1, 700), range(700), range(0)
    )
    assert (merge(first, second) == union).all() and not empty.any()
    assert (sketches(range(1))[0] == first).all()


def test_cardinality_estimate_is_within_tolerance():
    assert estimate_cardinality(
        sketches(range(1), range(40), range(100_000))
    ) == pytest.approx([1, 40, 100_000], rel=0.2)


def test_jaccard_estimate_is_unbiased_mle_and_prefilter_keeps_pairs_at_threshold():
    estimates, grid = [], np.linspace(0, 0.85, 851)
    for start in range(0, 200_000, 1000):
        query, *candidates = sketches(
            range(start, start + 95),
            range(start + 20, start + 100),
            range(start + 60, start + 140),
        )
        comparison = SketchComparison(
            query, 95, np.array(candidates), np.array([80, 80])
        )
        assert comparison.may_reach(0.75, 1e-7).tolist() == [True, False]
        estimates.append(comparison.estimate())
    assert np.mean(estimates, axis=0) == pytest.approx([0.75, 0.25], abs=0.01)
    assert grid[
        np.argmax([comparison.log_likelihood(j) for j in grid], axis=0)
    ] == pytest.approx(estimates[-1], abs=0.002)


@pytest.mark.parametrize("block_shingles", [250_000, 6000])
def test_clustering_matches_brute_force_for_dense_clusters_chains_and_threshold_pairs(
    spark, plans, block_shingles
):
    base = prose("base", 150)
    boilerplate = prose("notice", 60)
    chain_words = prose("chain", 400).split()
    rng = random.Random(0)
    texts = [
        replace_words(
            base, rng.sample(range(150), rng.randint(1, 7)), rng.randint(0, 3)
        )
        for _ in range(150)
    ]
    texts += [f"{boilerplate} {prose(n // 2, 25)} {n}" for n in range(40)] + [
        f"{boilerplate} {prose(-n - 99, n)}" for n in range(30)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    # Sets of 100, 75 and 56 shingles: the first two match exactly at the Jaccard threshold; the third matches neither.
    texts += [
        " ".join(prose("edge", 104).split()[:n_words]) for n_words in (104, 79, 60)
    ]
    texts += [
        None,
        "",
        " ",
        "Few Words",
        "few\nwords",
        "few words here",
        "É",
        "é",
        *[base] * 5,
    ]
    rng.shuffle(texts)
    actual = cluster_near_duplicates(
        documents(spark, texts), block_shingles=block_shingles
    ).collect()
    assert sorted(map(tuple, actual)) == groups_by_brute_force(texts)
    plans.assert_scalable()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.duplicate_groups(spark, sample_dir),
        run_reference_sql("duplicate_groups", sample_dir),
    )


def test_drops_only_the_exact_duplicate_from_edge_case_rows(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(
        row[:3] for row in deduplicated_df.collect() if set(row[3:]) == {"mine"}
    ) == Counter(set(EDGE_CASE_ROWS))


def test_empty_input_returns_no_rows(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []
