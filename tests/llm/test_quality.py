"""Tests for text quality metrics and for rule ordering and short-circuiting in the filter cascade."""

from __future__ import annotations

import time

import pytest

from shelfcast.llm import jobs
from shelfcast.llm.quality import (
    RULES,
    RuleProfile,
    TextMetrics,
    evaluate_quality,
    profile_rules,
)
from tests.compare import assert_same_rows, run_reference_sql
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose


def test_text_metrics_match_hand_computed_values():
    metrics = TextMetrics("a b é #\n \na b é #\nx<y a b\r\n".encode())
    assert (
        metrics.n_words,
        metrics.word_chars,
        metrics.n_symbols,
        metrics.n_dup_lines,
        metrics.n_repeat_words,
    ) == (11, 13, 3, 1, 8)
    assert (
        TextMetrics(b"go go go").n_repeat_words == 0
        and TextMetrics(b"go go go go").n_repeat_words == 4
    )


# Each text violates only the rule named by its key. The None entry passes every rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(0, 49),
    "repeated_phrases": " ".join(prose(0, 31).split() * 2),
    "repeated_lines": "\nmenu\n".join(prose(0, 170).splitlines()),
    "one_word_dominates": " deal ".join(prose(0, 60).split()),
    "odd_word_length": " ".join(word * 4 for word in prose(0, 60).split()),
    "many_symbols": prose(0, 60).replace(" ", "# "),
    "few_letters": prose(0, 60) + "".join(f" {1000 + n}" for n in range(20)),
    "shouting": prose(0, 60).upper(),
    None: prose(0, 50),
}


@pytest.mark.parametrize("fault", LOW_QUALITY_TEXTS)
def test_each_violation_triggers_only_its_own_rule(fault):
    assert [
        name
        for name, rule in RULES.items()
        if rule(TextMetrics(LOW_QUALITY_TEXTS[fault].encode()))
    ] == [fault] * bool(fault)


def test_rules_are_ordered_by_marginal_rejections_per_second():
    seconds = {"slow": 10, "echo": 1.5, "quick": 1, "idle": 0.1, "rare": 2}
    rejections = {("quick", "echo", "slow"): 60, ("slow",): 30, ("rare",): 8, (): 100}
    profile = RuleProfile(
        seconds, {frozenset(names): count for names, count in rejections.items()}
    )
    assert profile.cascade() == ["quick", "rare", "slow", "idle", "echo"]


def test_expensive_rule_runs_last_and_skips_already_rejected_documents(spark):
    calls = spark.sparkContext.accumulator(0)

    def expensive_rule(metrics: TextMetrics) -> bool:
        calls.add(1)
        deadline = time.thread_time() + 0.002
        while time.thread_time() < deadline:
            pass
        return metrics.n_words < 15

    docs = documents(spark, [prose(n, n) for n in range(20)])
    rules = {"costly": expensive_rule, "cheap": lambda metrics: metrics.n_words < 10}
    assert profile_rules(docs, rules).cascade() == ["cheap", "costly"]
    evaluated_df = evaluate_quality(docs, rules)
    calls_before = calls.value
    assert [row.rejected_by for row in sorted(evaluated_df.collect())] == [
        "cheap"
    ] * 10 + ["costly"] * 5 + [None] * 5
    assert calls.value - calls_before == 10


def test_job_matches_reference_sql_with_small_profiling_sample(spark, sample_dir):
    assert_same_rows(
        jobs.quality_verdicts(spark, sample_dir, sample_size=5),
        run_reference_sql("quality_verdicts", sample_dir),
    )


def test_each_edge_case_row_is_evaluated_on_its_full_text(odd_docs):
    actual = [
        row[:3] for row in evaluate_quality(odd_docs, measures=["n_words"]).collect()
    ]
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, count, count >= 50) for doc_id, count in word_counts), key=str
    )


def test_empty_input_returns_no_rows(no_docs):
    assert evaluate_quality(no_docs).collect() == []
