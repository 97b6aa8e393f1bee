"""Tests for secret patterns (against Python regexes) and randomness checks. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

from shelfcast.llm import jobs
from shelfcast.llm.randomness import (
    ENCODINGS,
    filter_random_tokens,
    with_randomness_tests,
)
from tests.llm.samples import documents, prose, read_sample_rows

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fake_key(seed: object, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_encodings_are_inferred_and_p_values_are_calibrated(spark):
    rows = [
        (name, make_fake_key(f"{n}{name}", ENCODINGS[name], 400))
        for name in ENCODINGS
        for n in range(100)
    ]
    actual = with_randomness_tests(
        spark.createDataFrame(rows, "made_as string, token string")
    ).collect()
    assert all(row.encoding == row.made_as for row in actual)
    for column in ("p_uniform", "p_runs", "p_trend", "p_serial"):
        assert 0.06 < sum(row[column] < 0.1 for row in actual) / len(actual) < 0.14
    assert sum(row.p_value < 0.05 for row in actual) / len(actual) < 0.08


def test_p_value_cutoff_is_computed_per_length_over_distinct_tokens(spark):
    # Benjamini-Hochberg: among the four short tokens, the third smallest p-value (0.03) is below 3/4 * 0.05, so three
    # are rejected. Among the two long tokens with p-values, 0.03 exceeds 1/2 * 0.05, regardless of duplicates.
    short_tokens = [
        ("a" * 20, 0.02),
        ("b" * 20, 0.026),
        ("c" * 20, 0.03),
        ("d" * 20, 0.5),
    ]
    long_tokens = [("e" * 40, 0.03)] * 9 + [("f" * 40, 0.5), ("g" * 40, None)]
    filtered_df = filter_random_tokens(
        spark.createDataFrame(
            short_tokens + long_tokens, "token string, p_value double"
        ),
        0.05,
    )
    assert {row.token[0] for row in filtered_df.collect()} == set("def")


def test_job_span_counts_and_hashes_match_reference(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(data_dir)}
    actual = jobs.secret_spans(spark, data_dir).collect()
    assert len(actual) == len(texts) and any(row.n_hex for row in actual)
    for row in actual:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_assignment_span_covers_key_and_value_but_min_length_applies_to_value_only(
    spark, tmp_path
):
    # These credentials are fake.
    text = f"😀 Token = '{'ab12' * 8}' password: 1234567 api_key=AKIA{'X' * 12}"
    documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:43,hex:11:43,assign:63:87,access:71:87"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert jobs.secret_spans(spark, str(tmp_path)).collect() == [
        (0, 2, 1, 1, digest, spans)
    ]
