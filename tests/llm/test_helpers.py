"""Tests for word splitting, hashing, group aggregates, connected components and scratch tables."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import Corpus
from shelfcast.llm.grouping import with_group_aggregates, with_running_total
from shelfcast.llm.staging import ScratchDir
from shelfcast.llm.words import WordSpans, window_hashes
from shelfcast.sources.storage import get_checkpoint_dir
from tests.llm.samples import EDGE_CASE_ROWS, documents


@settings(max_examples=200)
@given(st.lists(st.text("ab\x00 \t\n\x0b\x1c é", max_size=90)))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    texts = [text.encode() for text in texts] + [
        b"a" * length for length in (8, 9, 32, 33, 34, 34)
    ]
    spans = WordSpans(texts)
    words = [spans.data[start:end] for start, end in zip(spans.starts, spans.ends)]
    assert [
        words[offset : offset + count]
        for offset, count in zip(spans.firsts, spans.counts)
    ] == [t.split() for t in texts]
    for length in (1, 3, 6):
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        hashes = window_hashes(spans.hashes(), length).tolist()
        assert (
            len(set(windows))
            == len(set(hashes))
            == len(set(zip(windows, hashes, strict=True)))
        )


def test_group_aggregates_and_running_totals_distribute_hot_key(
    spark, configure, plans
):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(20_000).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id") % 2001)
    )
    with ScratchDir(spark, "test") as scratch:
        df = scratch.stage(
            with_group_aggregates(df, ["key"], "id", members=F.count("*"))
        )
        actual = with_running_total(
            df, nullif("key", lit(-1)), ["id"], col("id"), "before", scratch
        ).collect()
    group_sizes = Counter(row.key for row in actual)
    running_totals = Counter()
    for row in sorted(actual, key=lambda row: row.id):
        assert (row.members, row.before) == (
            group_sizes[row.key],
            running_totals[row.key],
        )
        running_totals[row.key] += row.id
    assert len(actual) == 20_000 and plans.most_rows_shuffled_to_a_task() < 6000


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(40, 60)),
        (1, 2),
        (2, 3),
        (3, 1),
        (1, 2),
        (7, 7),
    ]
    with ScratchDir(spark, "test") as scratch:
        roots = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        ).collect()
    expected = (
        dict.fromkeys(range(101, 164), 100)
        | dict.fromkeys(range(41, 60), 40)
        | {2: 1, 3: 1}
    )
    assert sorted(map(tuple, roots)) == sorted(expected.items())


def test_row_keys_are_unique_and_ordered_by_doc_id_nulls_last(odd_docs):
    rows = sorted(Corpus.of(odd_docs).select("doc_id").collect())
    assert len({row.row for row in rows}) == len(EDGE_CASE_ROWS)
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in EDGE_CASE_ROWS),
        key=lambda doc_id: np.inf if doc_id is None else doc_id,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_applies_copy_counts_with_and_without_broadcast(
    spark, configure, broadcast_bytes
):
    configure({"spark.shelfcast.maxBroadcastBytes": broadcast_bytes})
    copy_counts_df = spark.createDataFrame(
        [(0, 0), (1, 1), (2, 3)], "row long, copies long"
    )
    result_df = Corpus.of(documents(spark, ["a", "b", "c", "d"])).with_copies(
        copy_counts_df
    )
    assert sorted(row.text for row in result_df.collect()) == list("bcccd")


def test_scratch_dir_deletes_only_its_own_tables_on_exit(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    (checkpoint_dir / "tidy-by-someone-else").mkdir()
    with pytest.raises(KeyError), ScratchDir(spark, "tidy") as scratch:
        assert (
            scratch.stage(spark.range(3)).count() == 3
            and len(list(checkpoint_dir.glob("tidy-*"))) == 2
        )
        raise KeyError
    assert [path.name for path in checkpoint_dir.glob("tidy-*")] == [
        "tidy-by-someone-else"
    ]
