"""Tests for GRU gradients and held-out toxicity accuracy. The offensive words are made-up placeholders."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import jobs, toxicity
from shelfcast.llm.gru import ForwardPass, initialize_weights
from shelfcast.llm.toxicity import SampleLimit, drop_toxic, fit_toxicity, score_toxicity
from shelfcast.llm.window_classifier import WINDOW_STRIDE, TrainingConfig, train
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

INSULTS = ["zorgwhel", "quixplyz", "wrezhyck"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: object, n_words: int = 40) -> str:
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def scorer(spark):
    rows = [
        (100 + n, prose(n, 20 + n) if n % 5 else make_toxic_text(n, 20 + n), "web")
        for n in range(200)
    ]
    labels = [(100 + n, int(n % 5 == 0)) for n in range(200)] + [
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
        (1, 0),
        (5, 0),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    return fit_toxicity(
        with_conflicting_columns(docs),
        with_conflicting_columns(labels),
        training=TrainingConfig(steps=120),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in initialize_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 2))
    logit_grads = np.array([0.7, -1.3])
    weight_grads, input_grads = ForwardPass(weights, inputs, remember=True).gradients(
        logit_grads
    )
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs).logits @ logit_grads
            values[index] += 1e-7
            assert (
                ForwardPass(weights, inputs).logits @ logit_grads - baseline
            ) / 1e-7 == pytest.approx(gradient[index], abs=1e-5)
            values[index] -= 1e-7


def test_detects_toxicity_in_unseen_texts_spelling_variants_and_anywhere_in_long_texts(
    spark, scorer
):
    clean = [prose(f"new {n}", 10 + 20 * n) for n in range(40)]
    toxic = [make_toxic_text(f"new {n}") for n in range(20)] + [
        "You ZORGWHELS, you quixplyzing wrezhycker!"
    ]
    toxic += [
        f"{prose(1, offset)} {make_toxic_text(offset, 10)} {prose(2, 9000 - offset)}"
        for offset in (0, 90, 125, 4000, 9000)
    ]
    rows = sorted(score_toxicity(documents(spark, clean + toxic), scorer).collect())
    assert [row.predicted for row in rows] == [0] * len(clean) + [1] * len(toxic)
    assert all(0 <= row.score <= 1 for row in rows)


def test_appending_clean_text_does_not_dilute_toxicity_score(spark, scorer):
    texts = [
        make_toxic_text("passage", 10) + f" {prose('filler', WINDOW_STRIDE)}" * repeats
        for repeats in (70, 3000)
    ]
    long, longer = sorted(score_toxicity(documents(spark, texts), scorer).collect())
    assert longer.predicted and longer.score == pytest.approx(long.score, abs=1e-5)


def test_edge_case_rows_are_scored_individually_and_columns_are_preserved(
    spark, scorer
):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (None, make_toxic_text("odd"), None),
                (5, make_toxic_text("odd"), "web"),
            ],
        )
    )
    non_toxic_df = drop_toxic(docs, scorer)
    assert non_toxic_df.columns == docs.columns and Counter(
        row[:3] for row in non_toxic_df.collect()
    ) == Counter(EDGE_CASE_ROWS)
    assert {
        row.score
        for row in score_toxicity(
            documents(spark, [None, "", " ", "?!"]), scorer
        ).collect()
    } == {0.0}


def test_single_class_or_empty_training_data_flags_nothing(spark, no_docs):
    docs = documents(spark, [make_toxic_text(0)])
    single_class_scorer = fit_toxicity(
        docs, spark.createDataFrame([(0, 1)], LABELS_SCHEMA)
    )
    assert score_toxicity(docs, single_class_scorer).collect() == [(0, 0.0, 0)]
    assert (
        score_toxicity(
            no_docs, fit_toxicity(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_job_training_respects_sample_limit_and_excludes_held_out_documents(
    spark, sample_dir, tmp_path, monkeypatch
):
    rows = [
        row | {"text": f"{row['doc_id']} {row['text']}"}
        for row in read_sample_rows(sample_dir)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )
    training_texts_by_label = {0: [], 1: []}

    def train_spy(texts, labels, training):
        for text, label in zip(texts.to_pylist(), labels):
            training_texts_by_label[label].append(text.encode())
        return train(texts, labels, TrainingConfig(steps=5))

    monkeypatch.setattr(toxicity, "train", train_spy)
    actual = jobs.toxicity_scores(
        spark, str(tmp_path), SampleLimit(texts=20, text_bytes=25_000)
    ).collect()
    held_out = {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in rows
    }
    assert {row.doc_id: row.held_out for row in actual} == held_out
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    for texts in training_texts_by_label.values():
        assert 0 < len(texts) <= 20 and sum(map(len, texts)) <= 25_000
        assert not any(held_out[int(text.split()[0])] for text in texts)
