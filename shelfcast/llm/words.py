"""Vectorized word tokenization and n-gram hashing, for use inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_LONG_WORD_BYTES = 32
_ROW_OVERHEAD_BYTES = 256


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def text_slices(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Return row slices of a text column, so memory use scales with `target_bytes` rather than the batch size."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = run_starts((np.cumsum(sizes) - sizes) // target_bytes)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly `target_bytes` of the `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], target_bytes)
        )
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, which would otherwise stay at peak memory use."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of `data` with a little-endian uint64 at each byte offset."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


class WordSpans:
    """Byte offsets of the words in a batch of texts, split on ASCII whitespace.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` has `counts[t]` words, starting at word index `firsts[t]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_word_byte = (byte_values != 0x20) & (
            (byte_values < 0x09) | (byte_values > 0x0D)
        )
        word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_bounds[0::2]
        self.ends = word_bounds[1::2]
        text_bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        state = (lengths + (seed << 32)).astype(np.uint64) * GOLDEN_RATIO_64
        state = mix(
            state ^ (chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            state[pending] = mix(
                state[pending]
                ^ (
                    chunks[self.starts[pending] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for word_idx in pending:
            state[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]], seed
            )
        return state


def window_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash per complete window of `ngram_size` consecutive words."""
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        hashes = mix(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_size += step
    return hashes
