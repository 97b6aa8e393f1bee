"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are split into blocks. A block stores its minimum once and each value's delta from that minimum at a fixed
bit width, chosen to fit a percentile of the deltas. The high bits of larger deltas go to an exception list.

All numbers are little-endian. An encoded sequence consists of

    header      the number of values (8 bytes), and the bytes per exception value (8 bytes)
    index       per block, plus an end sentinel: minimum, first bit plane, first exception (4 bytes each)
    planes      per block, one bit plane of its deltas for each bit of its width, least significant first
    exceptions  the position of each within its block (1 byte), followed by the high bits of each
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

BLOCK_SIZE = 256
PERCENTILES = (90, 95, 99, 100)

_PLANE_BYTES = BLOCK_SIZE // 8
_ESTIMATED_EXCEPTION_BYTES = 2
_HEADER_FORMAT = "<QQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_DTYPE = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])


def _choose_bit_widths(deltas: np.ndarray, percentiles: Sequence[float]) -> np.ndarray:
    """For each block, choose the percentile bit width that minimizes its estimated size, including exceptions."""
    ranks = (
        np.ceil(np.array(percentiles) / 100 * BLOCK_SIZE)
        .astype(int)
        .clip(1, BLOCK_SIZE)
        - 1
    )
    bit_lengths = np.frexp(np.sort(deltas, axis=1)[:, ranks.min() :])[1]
    candidate_widths = bit_lengths[:, ranks - ranks.min()]
    exception_counts = (bit_lengths[:, None, :] > candidate_widths[:, :, None]).sum(
        axis=2
    )
    best = (
        candidate_widths * _PLANE_BYTES + exception_counts * _ESTIMATED_EXCEPTION_BYTES
    ).argmin(axis=1)
    return candidate_widths[np.arange(len(candidate_widths)), best].astype(np.uint32)


def pack(values: np.ndarray, percentiles: Sequence[float] = PERCENTILES) -> bytes:
    """Encode `values`, choosing each block's bit width from the best of `percentiles`."""
    blocks = np.pad(
        np.asarray(values, np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    index = np.zeros(len(blocks) + 1, _INDEX_DTYPE)
    index["minimum"][:-1] = blocks.min(axis=1)
    blocks -= index["minimum"][:-1, None]
    widths = _choose_bit_widths(blocks, percentiles)

    planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & (1 << bit % 8), bitorder="little").reshape(
            -1, _PLANE_BYTES
        )
    planes = planes[np.arange(planes.shape[1]) < widths[:, None]]

    blocks >>= widths[:, None]
    exception_positions = np.flatnonzero(blocks != 0)
    high_bits = blocks.ravel()[exception_positions]
    high_bits = high_bits.astype(
        np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
    )
    index["plane"][1:] = np.cumsum(widths)
    index["exception"] = np.searchsorted(
        exception_positions, np.arange(len(index)) * BLOCK_SIZE
    )
    sections = (
        index,
        planes,
        (exception_positions % BLOCK_SIZE).astype(np.uint8),
        high_bits,
    )
    return struct.pack(_HEADER_FORMAT, len(values), high_bits.itemsize) + b"".join(
        section.tobytes() for section in sections
    )


class PackedSequence:
    """A PFOR-encoded sequence. Reading a range decodes only the blocks that it overlaps."""

    def __init__(self, data: bytes | memoryview):
        self._count, exception_itemsize = struct.unpack_from(_HEADER_FORMAT, data)
        self.index = np.frombuffer(
            data, _INDEX_DTYPE, -(-self._count // BLOCK_SIZE) + 1, _HEADER_BYTES
        )
        _, num_planes, num_exceptions = self.index[-1].tolist()
        offset = _HEADER_BYTES + self.index.nbytes
        self._planes = np.frombuffer(
            data, np.uint8, num_planes * _PLANE_BYTES, offset
        ).reshape(-1, _PLANE_BYTES)
        offset += self._planes.nbytes
        self._places = np.frombuffer(data, np.uint8, num_exceptions, offset)
        self._high = np.frombuffer(
            data, f"<u{exception_itemsize}", num_exceptions, offset + num_exceptions
        )

    def __len__(self) -> int:
        return self._count

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values in the range [`start`, `stop`)."""
        stop = self._count if stop is None else min(stop, self._count)
        first_block = min(start, stop) // BLOCK_SIZE
        index = self.index[first_block : -(-stop // BLOCK_SIZE) + 1]
        widths = np.diff(index["plane"])
        planes = np.zeros((len(widths), widths.max(initial=0), _PLANE_BYTES), np.uint8)
        planes[np.arange(planes.shape[1]) < widths[:, None]] = self._planes[
            index["plane"][0] : index["plane"][-1]
        ]
        blocks = np.zeros((len(widths), BLOCK_SIZE), np.uint32)
        for bit in reversed(range(planes.shape[1])):
            blocks += blocks
            blocks += np.unpackbits(planes[:, bit], bitorder="little").reshape(
                -1, BLOCK_SIZE
            )

        exceptions = slice(index["exception"][0], index["exception"][-1])
        block_ids = np.repeat(np.arange(len(widths)), np.diff(index["exception"]))
        blocks[block_ids, self._places[exceptions]] |= (
            self._high[exceptions].astype(np.uint32) << widths[block_ids]
        )
        blocks += index["minimum"][:-1, None]
        return blocks.ravel()[
            start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]
