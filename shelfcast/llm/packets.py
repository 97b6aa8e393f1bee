"""Shuffle billions of tiny records as compressed packets, one per source block and bucket, rather than as rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from shelfcast.llm.words import run_starts


def serialize_packets(
    records: np.ndarray, buckets: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield one packet of structured `records` per bucket, preserving order. Bytes are transposed to compress better."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    record_bytes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    for start, stop in pairwise([*run_starts(buckets).tolist(), len(buckets)]):
        yield int(buckets[start]), compressor.compress(
            np.ascontiguousarray(record_bytes[start:stop].T).data
        )


def deserialize_packets(
    packets: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    buffers = [
        np.frombuffer(decompressor.decompress(packet), np.uint8)
        for packet in packets.to_pylist()
    ]
    records = np.empty(sum(map(len, buffers)) // dtype.itemsize, dtype)
    if buffers:
        record_bytes = [buffer.reshape(dtype.itemsize, -1).T for buffer in buffers]
        np.concatenate(
            record_bytes, out=records.view(np.uint8).reshape(-1, dtype.itemsize)
        )
    return records
