"""Tests for source mixing: per-source targets, epochs and weighted sampling."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from shelfcast.errors import OptionError
from shelfcast.llm import jobs
from shelfcast.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, read_sample_rows


def validate_and_group_by_source(plan) -> dict:
    """Assert the per-source invariants of a mix plan and return its rows grouped by source."""
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    for rows in groups.values():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)
        copies = [row.copies for row in rows if row.size]
        assert max(copies, default=0) - min(copies, default=0) <= 1
    return groups


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed_iteratively(
    spark, plans
):
    # The weights are 5, 2, 1, 5 over 2,000 words. Capping "Z" at 30 raises the target for "a" from 308 to 492, so it
    # is capped at 450. The remaining 1,520 words are split 1:5 between "é" and null.
    counts = {"Z": 1, "a": 15, "é": 84, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    groups = validate_and_group_by_source(
        plan_mix(
            documents(
                spark, [(n, prose(n, 10), source) for n, source in enumerate(sources)]
            )
        )
    )
    targets = {source: rows[0].target for source, rows in groups.items()}
    assert targets == pytest.approx(
        {"Z": 30, "a": 450, "é": 1520 / 6, None: 1520 * 5 / 6}
    )
    assert {row.copies for row in groups[None]} == {1, 2}
    assert not [
        node
        for node in plans.operators()
        if "Python" in node["nodeName"] or "Arrow" in node["nodeName"]
    ]


def test_sampling_is_weighted_by_quality_and_independent_of_partitioning(spark):
    rows = [(n, "one two", "web" if n < 6000 else "unnamed") for n in range(6100)]
    config = MixConfig({"web": 1}, share=0.1)
    quality = when(col("doc_id") % 2 == 0, 0.9).otherwise(0.3)
    first_df, second_df = (
        plan_mix(documents(spark, rows, partitions), config, quality).filter(
            "copies > 0"
        )
        for partitions in (1, 7)
    )
    sample_counts = Counter(
        row.doc_id % 2 for row in first_df.filter("source = 'web'").collect()
    )
    assert (
        sample_counts.total() == 610 and 2.3 < sample_counts[0] / sample_counts[1] < 3.5
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_job_targets_sum_to_total_word_count(spark, sample_dir):
    groups = validate_and_group_by_source(jobs.source_mix(spark, sample_dir))
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_sample_rows(sample_dir)
    }
    assert {
        row.doc_id: row.size for rows in groups.values() for row in rows
    } == word_counts
    assert sum(rows[0].target for rows in groups.values()) == pytest.approx(
        sum(word_counts.values())
    )


def test_mixing_edge_case_rows_preserves_columns_and_drops_blank_documents(odd_docs):
    mixed_df = mix_sources(odd_docs, MixConfig(share=5))
    assert mixed_df.columns == odd_docs.columns
    non_blank_rows = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    assert Counter(
        row[:3] for row in mixed_df.collect() if set(row[3:]) == {"mine"}
    ) == Counter(3 * non_blank_rows)


def test_empty_input_returns_no_rows(no_docs):
    assert plan_mix(no_docs).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(OptionError):
        MixConfig((1, -1))
