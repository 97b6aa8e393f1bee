"""End-to-end pipeline tests on a corpus seeded with known cases. All texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm.token_files import read_token_files
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, make_toxic_text

BENCHMARK_ITEM = prose("benchmark item", 25)
CLEAN_DOCS = [
    (100 + n, prose(n, 60 + n), "web" if n % 4 else "books") for n in range(120)
]
TOXIC_DOCS = [(300 + n, make_toxic_text(f"toxic {n}", 60), "web") for n in range(40)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1], "web"),
    (401, replace_words(CLEAN_DOCS[90][1], [70]), "web"),
]
CONTAMINATED_DOCS = [(500, f"{prose('around', 300)} {BENCHMARK_ITEM}", "books")]


@pytest.fixture
def folder(spark, tmp_path):
    def write_input_tables(rows: list[tuple]) -> str:
        labels = [
            (row[0], int(row in TOXIC_DOCS))
            for row in rows
            if row not in EDGE_CASE_ROWS
        ]
        with_conflicting_columns(documents(spark, rows)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_input_tables


def test_each_stage_receives_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = {}
    rows = CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_ROWS

    def spy_on_stage(name, stage_fn):
        def run_stage(spark, docs, sf_dir):
            assert (
                docs.columns == with_conflicting_columns(documents(spark, [])).columns
            )
            stage_inputs[name] = Counter(
                row[:3] for row in docs.collect() if set(row[3:]) == {"mine"}
            )
            return stage_fn(spark, docs, sf_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    token_rows = corpus_pipeline.run(spark, folder(rows)).collect()
    assert stage_inputs["toxicity"] == Counter(rows)
    assert stage_inputs["near_dedup"] == Counter(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_ROWS
    )
    assert stage_inputs["decontamination"] == Counter(
        {*CLEAN_DOCS, *CONTAMINATED_DOCS, *EDGE_CASE_ROWS}
    )
    assert stage_inputs["mixing"] == Counter({*CLEAN_DOCS, *EDGE_CASE_ROWS})
    mixed_counts = stage_inputs["token_output"]
    assert (
        set(mixed_counts) < set(stage_inputs["mixing"])
        and max(mixed_counts.values()) == 3
    )
    assert Counter(row.doc_id for row in token_rows) == Counter(
        row[0] for row in mixed_counts.elements()
    )
    assert max(row.start + row.n_tokens for row in token_rows) == sum(
        row.n_tokens for row in token_rows
    )


def test_empty_corpus_passes_through_all_stages(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).collect() == []


def test_checkpointed_run_resumes_after_interruption_and_restarts_when_input_changes(
    spark, folder, tmp_path, monkeypatch
):
    data_dir, calls = folder(CLEAN_DOCS), []

    def make_filter_stage(limit):
        def run_stage(spark, docs, sf_dir):
            calls.append(limit)
            if calls == [150, 110]:
                raise InterruptedError
            return docs.filter(f"doc_id < {limit}")

        return f"below_{limit}", run_stage

    def run_pipeline():
        return corpus_pipeline.prepare_corpus(
            spark, data_dir, str(tmp_path / "out")
        ).collect()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(150), make_filter_stage(110), corpus_pipeline.STAGES[-1]],
    )
    with pytest.raises(InterruptedError):
        run_pipeline()
    summary = run_pipeline()
    assert [row[1:3] for row in summary] == [
        ("input", 120),
        ("below_150", 50),
        ("below_110", 10),
        ("token_output", 10),
    ]
    assert sorted(
        row.doc_id for row in read_token_files(spark, summary[-1].folder).collect()
    ) == list(range(100, 110))
    assert run_pipeline() == summary and calls == [150, 110, 110]

    with_conflicting_columns(documents(spark, ["one more"])).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    assert [row.documents for row in run_pipeline()] == [121, 51, 11, 11]
