"""Spark expressions for SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched, combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    concat,
    expr,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
)

from shelfcast.errors import OptionError

MAX_WIDTH = 63

_NIBBLE_LSB_MASK = 0x1111111111111111
_BYTE_LSB_MASK = 0x0101010101010101
# The largest count that fits in the top nibble of a signed long without overflow.
_NIBBLE_LIMIT = 7


def simhash(hashes: Column) -> Column:
    """Compute the SimHash fingerprint as the bitwise majority of an array of longs."""

    def append_majority_bit(acc: Column, bit: Column) -> Column:
        n_ones = size(F.filter(hashes, lambda value: getbit(value, bit) == 1))
        return shiftleft(acc, 1).bitwiseOR((2 * n_ones > size(hashes)).cast("long"))

    return aggregate(
        sequence(lit(63), lit(0)), lit(0).cast("long"), append_majority_bit
    )


def window_simhash(hashes_col: str, start_col: str, width: int) -> Column:
    """Compute `simhash` over an odd `width` of values from the array `hashes_col`, at the 0-based offset `start_col`.

    Positions past the end count as 0. The 64 counters are packed into a few longs, first in 4-bit and then in 8-bit
    lanes, so the whole window compiles to a short arithmetic expression instead of a loop over bits.
    """
    values = [
        f"coalesce(get({hashes_col}, {start_col} + {index}), 0L)"
        for index in range(width)
    ]
    majority_bias = (64 - (width + 1) // 2) * _BYTE_LSB_MASK

    def build_nibble_counts_sql(group: tuple[str, ...], bit: int) -> str:
        return " + ".join(
            f"(shiftright({value}, {bit % 4}) & {_NIBBLE_LSB_MASK}L)" for value in group
        )

    def build_majority_sql(bit: int) -> str:
        groups = (
            build_nibble_counts_sql(group, bit)
            for group in batched(values, _NIBBLE_LIMIT)
        )
        counts = " + ".join(
            f"(shiftright({group}, {bit // 4 * 4}) & {15 * _BYTE_LSB_MASK}L)"
            for group in groups
        )
        return f"shiftleft(shiftright({counts} + {majority_bias}L, 6) & {_BYTE_LSB_MASK}L, {bit})"

    # Repeat the expression so Spark codegen gives it its own method. Several in one method are too large for the JVM to compile.
    fingerprint = expr(" | ".join(map(build_majority_sql, range(8))))
    return fingerprint.bitwiseAND(fingerprint)


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing scheme in which any two fingerprints within Hamming distance `radius` share a join key.

    Fingerprints are split into `blocks` blocks. A pair within the radius differs by at most `radius // blocks` bits in
    at least one block, so a stored fingerprint is indexed under every value within that distance of each of its blocks.
    """

    radius: int
    blocks: int

    def __post_init__(self) -> None:
        if not 2 <= self.blocks <= 16 or not 0 <= self.radius < 3 * self.blocks:
            raise OptionError(
                "use 2 to 16 blocks, and a radius below three bits for each"
            )

    def _bits(self, block: int) -> range:
        return range(64 * block // self.blocks, 64 * (block + 1) // self.blocks)

    def _flips(self, block: int) -> list[int]:
        bit_masks = [1 << bit for bit in range(len(self._bits(block)))]
        return [
            sum(masks)
            for count in range(self.radius // self.blocks + 1)
            for masks in combinations(bit_masks, count)
        ]

    @property
    def keys_per_entry(self) -> int:
        return sum(len(self._flips(block)) for block in range(self.blocks))

    def _value(self, fingerprint: Column, block: int) -> Column:
        bits = self._bits(block)
        return shiftright(fingerprint, bits.start).bitwiseAND((1 << len(bits)) - 1)

    def probe_keys(self, fingerprint: Column) -> list[Column]:
        """Return one join key per block: the block's value prefixed with its index."""
        block_stride = 2 << 64 // self.blocks
        return [
            self._value(fingerprint, block) + block * block_stride
            for block in range(self.blocks)
        ]

    def stored_keys(self, fingerprint: Column) -> Column:
        def expand_key(block: int, key: Column) -> Column:
            return transform(lit(self._flips(block)), lambda mask: key.bitwiseXOR(mask))

        return concat(
            *(
                expand_key(block, key)
                for block, key in enumerate(self.probe_keys(fingerprint))
            )
        )

    def within_radius(self, left: Column, right: Column) -> Column:
        return bit_count(left.bitwiseXOR(right)) <= self.radius

    def first_meeting(self, probe: Column, stored: Column) -> Column:
        """Return the first probe key that matches `stored`, for deduplicating pairs that match on several keys."""
        block_distances = (
            bit_count(self._value(probe.bitwiseXOR(stored), block))
            for block in range(self.blocks)
        )
        block_matches = (
            distance <= self.radius // self.blocks for distance in block_distances
        )
        return coalesce(*map(when, block_matches, self.probe_keys(probe)))
