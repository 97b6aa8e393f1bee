"""Tests for corpus jobs on a cluster whose shared storage is a mounted `file:` path."""

from __future__ import annotations

import pytest

import corpus_pipeline
from shelfcast.llm import jobs
from tests.llm.samples import read_sample_rows

SHARED_STORAGE_JOBS = [
    ("balanced_shards", "documents", "doc_id"),
    ("token_export", "documents", "doc_id"),
    ("duplicate_groups", "documents", "doc_id"),
    ("page_articles", "pages", "page_id"),
    ("secret_spans", "documents", "doc_id"),
    ("toxicity_scores", "documents", "doc_id"),
    ("source_mix", "documents", "doc_id"),
    ("benchmark_leaks", "documents", "doc_id"),
    ("repeated_passages", "documents", "doc_id"),
]


@pytest.mark.parametrize(("name", "table", "key"), SHARED_STORAGE_JOBS)
def test_job_returns_one_row_per_input_row_on_mounted_storage(
    cluster, sample_dir, name, table, key
):
    rows = getattr(jobs, name)(cluster, sample_dir).collect()
    assert sorted(row[key] for row in rows) == sorted(
        row[key] for row in read_sample_rows(sample_dir, table)
    )


def test_pipeline_exports_tokens_on_mounted_storage(cluster, sample_dir):
    token_rows = corpus_pipeline.run(cluster, sample_dir).collect()
    assert {row.doc_id for row in token_rows} <= {
        row["doc_id"] for row in read_sample_rows(sample_dir)
    }
    assert max(row.start + row.n_tokens for row in token_rows) == sum(
        row.n_tokens for row in token_rows
    )
