"""Remove duplicate substrings from a corpus by iteratively doubling the window length.

A window can be a duplicate only if all the shorter windows it contains are duplicates too. Each level therefore
compares windows of one length across the corpus and passes on only the segments in which every window is
duplicated. The next level searches those segments with windows twice as long, until no candidates remain.

Each level takes two shuffles: windows are bucketed by hash to find matches, then duplicate positions are bucketed
by document. Windows are deduplicated map-side so only the first local occurrence is compared, and the bucket count
scales with the word count, so neither a frequent passage nor a large corpus overloads a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfcast.errors import OptionError
from shelfcast.llm.corpus import Corpus, text_or_empty
from shelfcast.llm.packets import deserialize_packets, serialize_packets
from shelfcast.llm.staging import ScratchDir, with_join_hint, stage
from shelfcast.llm.words import (
    WordSpans,
    concat_ranges,
    run_starts,
    split_batches,
    to_utf8_bytes,
    window_hashes,
)

_POSITION_FIELDS = [("row", "<i8"), ("start", "<i4")]
_WINDOW_DTYPE = np.dtype([("key", "<u8"), ("check", "<u8"), *_POSITION_FIELDS])
# Below `min_words` a false positive only costs extra work, so a short key is enough for the shuffle.
_PREFILTER_WINDOW_DTYPE = np.dtype([("key", "<u4"), *_POSITION_FIELDS])
_DUPLICATE_DTYPE = np.dtype([*_POSITION_FIELDS, ("later", "?")])

_MESSAGE_SCHEMA = "is_repeat boolean, bucket long, packet binary"
_RUN_SCHEMA = "row long, start long, n_words long, later boolean, text binary"

_BLOCK_BYTES = 4 << 20
_BYTES_PER_WORD = 6
_PRIME = (1 << 31) - 1


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = 20,
    max_words: int | None = None,
    bucket_words: int = 1_000_000,
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start position. Windows are compared on the original input using
    128-bit hashes. Returns one row per row of `docs`: `doc_id`, the remaining `text` with its whitespace preserved,
    `n_words` (before removal), `n_removed`, `removed` (spans of `start` and `n_words`) and `longest_repeat`. The
    last is the largest window length searched, from `min_words` up, at which the document has a duplicated window,
    or 0 if there is none. Set `max_words` to `min_words` to skip the higher levels without changing what is removed.

    Null text is treated as empty, and long texts are never truncated. Rows with the same `doc_id` are treated as
    separate documents in a deterministic order, so one of two identical rows is kept intact; null ids sort last.
    Empty input returns no rows.
    """
    if min_words < 1 or (max_words is not None and max_words < min_words):
        raise OptionError("min_words must be at least 1, and max_words no less than it")
    corpus = Corpus.of(docs)
    segments = corpus.select(
        lit(0).cast("long").alias("start"), text_or_empty().cast("binary").alias("text")
    )
    with ScratchDir(docs.sparkSession, "substrings") as scratch:
        level_runs = [
            docs.sparkSession.createDataFrame([], f"{_RUN_SCHEMA}, length int")
        ]
        n_words = (
            segments.agg(F.sum(F.length("text") + _BYTES_PER_WORD)).first()[0] or 0
        ) // _BYTES_PER_WORD
        length = (min_words + 1) // 2
        while n_words and (max_words is None or length <= max_words):
            level = _DedupLevel(length, min_words, buckets=-(-n_words // bucket_words))
            runs = scratch.stage(level.repeated_runs(segments))
            if length >= min_words:
                level_runs.append(runs.withColumn("length", lit(length)))
            length = level.next_length
            segments = runs.filter(~col("later") & (col("n_words") >= length))
            (n_words,) = segments.agg(F.sum("n_words")).first()

        removed_spans = sort_array(
            collect_list(when(col("later"), struct("start", "n_words")))
        )
        duplicates = reduce(DataFrame.unionByName, level_runs).groupBy("row")
        duplicates = stage(
            duplicates.agg(
                removed_spans.alias("removed"), F.max("length").alias("longest_repeat")
            ),
            "repeats",
        )

    annotated = corpus.select("doc_id", "text").join(
        with_join_hint(duplicates), "row", "left"
    )
    annotated = annotated.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        coalesce("removed", array()).alias("removed"),
        zeroifnull("longest_repeat").alias("longest_repeat"),
    )
    return annotated.mapInArrow(
        _remove_spans,
        f"{annotated.schema.toNullable().toDDL()}, n_words long, n_removed long",
    )


@dataclass(frozen=True)
class _DedupLevel:
    length: int
    deciding_length: int
    buckets: int

    @property
    def next_length(self) -> int:
        return (
            self.deciding_length
            if self.length < self.deciding_length
            else 2 * self.length
        )

    @property
    def _sent(self) -> np.dtype:
        return (
            _PREFILTER_WINDOW_DTYPE
            if self.length < self.deciding_length
            else _WINDOW_DTYPE
        )

    def repeated_runs(self, segments: DataFrame) -> DataFrame:
        """Return the maximal runs of duplicated windows in `segments`, with their text if the next level needs it.

        At `deciding_length`, also return the runs of windows that are not first occurrences, flagged as `later`.
        """

        def merge_bucket(bucket_segments: pa.Table, messages: pa.Table) -> pa.Table:
            return self._gather(
                bucket_segments,
                deserialize_packets(messages["packet"], _DUPLICATE_DTYPE),
            )

        segments = segments.select("row", "start", "text")
        shuffled = (
            segments.mapInArrow(self._send, _MESSAGE_SCHEMA)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        grouped_duplicates = shuffled.mapInArrow(
            self._compare, _MESSAGE_SCHEMA
        ).groupBy("bucket")
        grouped_segments = segments.withColumn(
            "bucket", self._home(col("row"))
        ).groupBy("bucket")
        return grouped_segments.cogroup(grouped_duplicates).applyInArrow(
            merge_bucket, _RUN_SCHEMA
        )

    def _home(self, row_ids: Column | np.ndarray) -> Column | np.ndarray:
        """Hash each document to a bucket, using arithmetic that gives the same result in Spark and NumPy."""
        return (
            (row_ids % _PRIME + _PRIME) % _PRIME * 1_327_217_885 % _PRIME % self.buckets
        )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BLOCK_BYTES):
            distinct, duplicates = _find_duplicate_windows(self._windows(batch))
            buckets = (distinct["key"] >> np.uint64(32)) % np.uint64(self.buckets)
            yield _to_message_batch(
                False,
                serialize_packets(
                    distinct[list(self._sent.names)].astype(self._sent), buckets
                ),
            )
            yield _to_message_batch(
                True, serialize_packets(duplicates, self._home(duplicates["row"]))
            )

    def _windows(self, batch: pa.RecordBatch) -> np.ndarray:
        words = WordSpans(to_utf8_bytes(batch["text"]))
        window_counts = np.maximum(words.counts - self.length + 1, 0)
        word_indices = concat_ranges(words.firsts, window_counts)
        windows = np.zeros(len(word_indices), _WINDOW_DTYPE)
        windows["row"] = np.repeat(batch["row"].to_numpy(), window_counts)
        windows["start"] = word_indices + np.repeat(
            batch["start"].to_numpy() - words.firsts, window_counts
        )
        for seed, field in enumerate(self._sent.names[: -len(_POSITION_FIELDS)]):
            windows[field] = window_hashes(words.hashes(seed), self.length)[
                word_indices
            ]
        return windows

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find duplicates one bucket at a time, keeping only that bucket's first occurrences in memory."""
        current_bucket, distinct = None, None
        for batch in batches:
            is_repeat = batch["is_repeat"].to_numpy(zero_copy_only=False)
            yield batch.filter(is_repeat)
            batch = batch.filter(~is_repeat)
            bucket_starts = run_starts(batch["bucket"].to_numpy()).tolist()
            for start, stop in zip(bucket_starts, [*bucket_starts[1:], len(batch)]):
                windows = deserialize_packets(batch["packet"][start:stop], self._sent)
                if current_bucket == batch["bucket"][start].as_py():
                    windows = np.concatenate([distinct, windows])
                current_bucket, (distinct, duplicates) = batch["bucket"][
                    start
                ].as_py(), _find_duplicate_windows(windows)
                yield _to_message_batch(
                    True, serialize_packets(duplicates, self._home(duplicates["row"]))
                )

    def _gather(self, segments: pa.Table, duplicates: np.ndarray) -> pa.Table:
        """Merge one document bucket's duplicated windows into runs. Positions pack document rank and word offset."""
        segments = segments.sort_by([("row", "ascending"), ("start", "ascending")])
        row_ids = segments["row"].to_numpy()
        segment_starts = (
            np.searchsorted(row_ids, row_ids) << 32 | segments["start"].to_numpy()
        )
        positions = (
            np.searchsorted(row_ids, duplicates["row"]) << 32 | duplicates["start"]
        )

        def build_table(
            starts: np.ndarray,
            lengths: np.ndarray,
            is_later: bool,
            texts: list[bytes | None],
        ) -> pa.Table:
            flags = np.full(len(starts), is_later)
            texts = pa.array(texts, pa.binary())
            columns = [
                row_ids[starts >> 32],
                starts & 0xFFFFFFFF,
                lengths,
                flags,
                texts,
            ]
            return pa.table(columns, ["row", "start", "n_words", "later", "text"])

        starts, lengths = self._runs(positions)
        words = WordSpans(to_utf8_bytes(segments["text"]))
        segment_indices = np.searchsorted(segment_starts, starts, "right") - 1
        word_indices = (
            words.firsts[segment_indices] + starts - segment_starts[segment_indices]
        )
        spans = zip(
            words.starts[word_indices].tolist(),
            words.ends[word_indices + lengths - 1].tolist(),
            lengths >= self.next_length,
        )
        runs = build_table(
            starts,
            lengths,
            False,
            [words.data[start:end] if needed else None for start, end, needed in spans],
        )
        if self.length != self.deciding_length:
            return runs
        starts, lengths = self._runs(positions[duplicates["later"]], reach=self.length)
        return pa.concat_tables(
            [runs, build_table(starts, lengths, True, [None] * len(starts))]
        )

    def _runs(
        self, positions: np.ndarray, reach: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and word count of each run of windows starting at most `reach` words apart."""
        positions = np.sort(positions)
        first_positions = positions[np.diff(positions, prepend=-reach - 1) > reach]
        last_positions = positions[
            np.diff(positions, append=np.iinfo(np.int64).max) > reach
        ]
        return first_positions, last_positions - first_positions + self.length


def _to_message_batch(
    is_repeat: bool, packets: Iterable[tuple[int, bytes]]
) -> pa.RecordBatch:
    message_type = pa.struct(
        {"is_repeat": pa.bool_(), "bucket": pa.int64(), "packet": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(
        pa.array([(is_repeat, *packet) for packet in packets], message_type)
    )


def _find_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each distinct window, and every position of those that occur more than once."""

    def equals_previous(field: str) -> np.ndarray:
        values = windows[field][order]
        return np.concatenate(
            [np.zeros(min(len(values), 1), bool), values[1:] == values[:-1]]
        )

    order = np.argsort(windows["key"])
    matches_previous = equals_previous("key")
    if (
        "check" in windows.dtype.names
        and (matches_previous & ~equals_previous("check")).any()
    ):
        order = np.lexsort([windows["check"], windows["key"]])
        matches_previous = equals_previous("key") & equals_previous("check")

    has_match = matches_previous | np.roll(matches_previous, -1)
    duplicate_indices = order[has_match]
    is_group_start = ~matches_previous[has_match]
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    row_ids = windows["row"][duplicate_indices]
    in_first_row = row_ids == np.minimum.reduceat(row_ids, group_starts)[group_ids]
    starts = np.where(
        in_first_row, windows["start"][duplicate_indices], np.iinfo(np.int32).max
    )

    is_repeat, is_later = np.zeros((2, len(windows)), bool)
    is_repeat[duplicate_indices] = True
    is_later[duplicate_indices] = (
        starts != np.minimum.reduceat(starts, group_starts)[group_ids]
    )
    duplicates = np.empty(len(duplicate_indices), _DUPLICATE_DTYPE)
    for field, values in (
        ("row", windows["row"]),
        ("start", windows["start"]),
        ("later", is_later),
    ):
        duplicates[field] = values[is_repeat]
    return windows.compress(~is_later), duplicates


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete each span in `removed` from the text, along with the span's trailing whitespace."""
    for batch in split_batches(batches, _BLOCK_BYTES):
        texts = to_utf8_bytes(batch["text"])
        offset = 1
        n_removed = []
        words = WordSpans(texts)
        for index, spans in enumerate(batch["removed"].to_pylist()):
            cursor = offset
            end = offset + len(texts[index])
            kept_parts = []
            word_starts = words.starts[words.firsts[index] :][: words.counts[index]]
            for span in spans:
                stop = span["start"] + span["n_words"]
                kept_parts.append(words.data[cursor : word_starts[span["start"]]])
                cursor = word_starts[stop] if stop < len(word_starts) else end
            texts[index], offset = (
                b"".join([*kept_parts, words.data[cursor:end]]),
                end + 1,
            )
            n_removed.append(sum(span["n_words"] for span in spans))
        batch = batch.set_column(
            1, "text", pa.array(texts, pa.binary()).view(pa.string())
        )
        yield batch.append_column("n_words", pa.array(words.counts)).append_column(
            "n_removed", pa.array(n_removed)
        )
