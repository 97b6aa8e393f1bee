"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Sequence
from itertools import batched, chain, compress

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    mix,
    concat_ranges,
)

# Normalizer and pre-tokenizer steps of lowercased, word-level BPE tokenizers. A match of the split pattern never
# contains whitespace, or a letter followed by punctuation.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_END_OF_WORD_SUFFIX = "</w>"
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)

_OTHER, _SPACE, _LETTER, _PUNCTUATION = range(4)
_CHARS_BY_KIND = {
    _SPACE: string.whitespace,
    _LETTER: string.ascii_letters,
    _PUNCTUATION: string.punctuation,
}
_BYTE_KINDS = bytes(
    next((kind for kind in _CHARS_BY_KIND if chr(code) in _CHARS_BY_KIND[kind]), _OTHER)
    for code in range(256)
)
# The smallest UTF-8 lead byte of any combining mark.
_FIRST_COMBINING_LEAD = 0xCC

_KEY_BYTES = 23

# The concatenated token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


def is_word_level(definition: dict) -> bool:
    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            definition[component].get(steps_key, [definition[component]])
            if definition.get(component)
            else []
        )

    steps = [
        *get_steps("normalizer", "normalizers"),
        *get_steps("pre_tokenizer", "pretokenizers"),
    ]
    return (
        len(steps) == len(_WORD_LEVEL_NORMALIZERS)
        and all(
            step | expected == step
            for step, expected in zip(steps, _WORD_LEVEL_NORMALIZERS)
        )
        and not any(token["normalized"] for token in definition.get("added_tokens", []))
        and definition["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not definition["model"].get("dropout")
    )


class _PieceCache:
    """Caches the token ids of text pieces in a fixed-size hash table that is cleared when it fills up.

    Keys hold the piece's bytes and length, so there are no false hits. Pieces over `_KEY_BYTES` are always re-encoded.
    """

    def __init__(self, tokenize: Callable[[Sequence[bytes]], Encoded], n_slots: int):
        self._tokenize, self._slots = tokenize, n_slots
        self._clear()

    def _clear(self) -> None:
        self._keys, self._spans = np.zeros((self._slots, 3), np.uint64), np.full(
            (self._slots, 2), -1, np.int32
        )
        self._ids, self._entries = bytearray(), 0

    def encode(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> Encoded:
        """Return the token ids of each `data[start:end]`. Pass at most `n_slots // 4` pieces per call."""
        if self._entries > 0.7 * self._slots or len(self._ids) > 32 * self._slots:
            self._clear()
        slots = self._find_or_claim(self._keys_of(data, starts, ends - starts))
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero(spans[:, 0] < 0)
        new_slots, first_indices = np.unique(slots[misses], return_index=True)
        byte_ranges = zip(
            starts[misses[first_indices]].tolist(), ends[misses[first_indices]].tolist()
        )
        ids, counts = self._tokenize([data[start:end] for start, end in byte_ranges])
        self._spans[new_slots] = np.column_stack(
            [len(self._ids) // ids.itemsize + np.cumsum(counts) - counts, counts]
        )
        self._ids += ids.tobytes()
        self._entries += len(new_slots)
        spans[misses] = self._spans[slots[misses]]
        return (
            np.frombuffer(self._ids, np.uint32).take(concat_ranges(*spans.T)),
            spans[:, 1],
        )

    def _keys_of(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        chunks = sliding_uint64_view(data)
        keys = np.zeros((len(starts), 3), np.uint64)
        for part in range(3):
            rows = np.flatnonzero(lengths > 8 * part) if part else slice(None)
            keys[rows, part] = (
                chunks[starts[rows] + 8 * part]
                & LOW_BYTE_MASKS[np.minimum(lengths[rows] - 8 * part, 8)]
            )
        too_long = np.flatnonzero(lengths > _KEY_BYTES)
        keys[too_long] = 0
        keys[too_long, 0] = self._entries + np.arange(len(too_long))
        keys[:, 2] |= np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64) << np.uint64(
            56
        )
        return keys

    def _find_or_claim(self, keys: np.ndarray) -> np.ndarray:
        """Find or allocate the slot for each key using vectorized linear probing."""
        slots = (
            mix(
                (keys[:, 0] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64
                + keys[:, 2]
            ).view(np.int64)
            % self._slots
        )
        pending, probe_slots = np.arange(len(keys)), slots
        while len(pending):
            stored = self._keys.take(probe_slots, axis=0)
            free = np.flatnonzero(stored[:, 2] == 0)
            new_slots, first_indices = np.unique(probe_slots[free], return_index=True)
            self._keys[new_slots] = keys[free[first_indices]]
            stored[free] = self._keys[probe_slots[free]]
            stored ^= keys
            collisions = np.flatnonzero(
                (stored[:, 0] | stored[:, 1] | stored[:, 2]) != 0
            )
            pending = pending[collisions]
            keys = keys.take(collisions, axis=0)
            probe_slots = (probe_slots[collisions] + 1) % self._slots
            slots[pending] = probe_slots
        return slots


class TextEncoder:
    """Encodes UTF-8 texts without truncating them or adding special tokens.

    A word-level tokenizer encodes a word the same way in any context, so each distinct word is encoded once and
    cached. This produces the same ids several times faster.
    """

    def __init__(self, definition: str, cache_slots: int = 1 << 21):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memo = (
            _PieceCache(self._tokenize_pieces, cache_slots)
            if is_word_level(json.loads(definition))
            else None
        )
        self._pieces_at_once = cache_slots // 4
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True

    def encode(self, texts: Sequence[bytes]) -> Encoded:
        if self._memo is None:
            return self._tokenize(texts)
        original = b" ".join([b"", *texts, b" " * 8])
        data = _lowercase_ascii(original)
        starts, ends = _pieces(data)
        if not len(starts) or any(
            token in data or token in original for token in self._added
        ):
            return self._tokenize(texts)
        chunks = (
            slice(offset, offset + self._pieces_at_once)
            for offset in range(0, len(starts), self._pieces_at_once)
        )
        ids, counts = map(
            np.concatenate,
            zip(
                *(
                    self._memo.encode(data, starts[chunk], ends[chunk])
                    for chunk in chunks
                )
            ),
        )
        text_bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        return ids, np.diff(np.append(0, np.cumsum(counts))[text_bounds])

    def _tokenize_pieces(self, pieces: Sequence[bytes]) -> Encoded:
        """Tokenize pieces, joining alphabetic words for speed and splitting the result at end-of-word tokens."""
        is_alpha = np.array(
            [piece.decode(errors="replace").isalpha() for piece in pieces], bool
        )
        word_ids, _ = self._tokenize(
            [b" ".join(words) for words in batched(compress(pieces, is_alpha), 32)]
        )
        word_ends = np.flatnonzero(self._ends_word[word_ids])
        if len(word_ends) != is_alpha.sum():
            return self._tokenize(pieces)
        counts = np.empty(len(pieces), np.int64)
        counts[is_alpha] = np.diff(word_ends, prepend=-1)
        other_ids, counts[~is_alpha] = self._tokenize(list(compress(pieces, ~is_alpha)))
        ids = np.empty(counts.sum(), np.uint32)
        in_word = np.repeat(is_alpha, counts)
        ids[in_word], ids[~in_word] = word_ids, other_ids
        return ids, counts

    def _tokenize(self, texts: Sequence[bytes]) -> Encoded:
        decoded = [text.decode(errors="replace") for text in texts]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64, len(ids)
        )


def _lowercase_ascii(data: bytes) -> bytes:
    """Lowercase A-Z unless a combining mark may follow, since uppercase letters can compose differently."""
    codes = np.frombuffer(data, np.uint8).copy()
    can_lowercase = (
        (codes[:-1] >= ord("A"))
        & (codes[:-1] <= ord("Z"))
        & (codes[1:] < _FIRST_COMBINING_LEAD)
    )
    codes[:-1] += can_lowercase.view(np.uint8) * (ord("a") - ord("A"))
    return codes.tobytes()


def _pieces(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return piece start and end offsets, splitting on whitespace and where punctuation follows an ASCII letter."""
    kinds = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    is_space = kinds == _SPACE
    is_split = (kinds[:-1] == _LETTER) & (kinds[1:] == _PUNCTUATION)
    return (
        np.flatnonzero(is_split | (is_space[:-1] > is_space[1:])) + 1,
        np.flatnonzero(is_split | (is_space[:-1] < is_space[1:])) + 1,
    )


class BroadcastEncoder:
    """Broadcasts a tokenizer to the executors once. Each worker process reuses its encoder across tasks."""

    def __init__(self, spark: SparkSession, definition: str):
        self._slot = spark.sparkContext.broadcast({"definition": definition})

    def local(self) -> TextEncoder:
        worker_state = self._slot.value
        if "encoder" not in worker_state:
            # A task has one core, but the library would start a thread for every core on the machine.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        return worker_state["encoder"]
