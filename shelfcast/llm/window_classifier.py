"""A text classifier that reads overlapping windows of words with the network in `gru`.

A word enters the network twice over: as a whole, and by its character n-grams, which also cover spellings that
were never seen. Each of the two has a learned embedding and a count ratio, the log-odds of the label among the
training texts that hold it (Wang and Manning, 2012). The ratios let a few dozen positive texts go a long way.
A text scores as its worst window does, less a bounded allowance for its length, so a short passage is not drowned
by a long text around it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.gru import Adam, ForwardPass, Weights, initialize_weights, sigmoid
from shelfcast.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    WordSpans,
    sliding_uint64_view,
    concat_ranges,
    text_slices,
    to_utf8_bytes,
)

WINDOW_WORDS = 128
WINDOW_STRIDE = 96

_NGRAM_BYTES = (4, 5, 6, 7)
_TABLE_BITS = 23
_EMBEDDING_ROWS, _EMBEDDING_SIZE = 1 << 16, 4
_RATIO_INPUTS = 2
_WHOLE_WORD_INPUTS = [*range(_EMBEDDING_SIZE), 2 * _EMBEDDING_SIZE]
_PRIOR_COUNT = 6.0
# The worst of many harmless windows looks worse than one does. This times their log is taken off the logit.
_ALLOWANCE = 0.5
# The allowance stops growing at this many windows, or enough harmless text would hide any passage.
_ALLOWANCE_WINDOWS = 64
_SCORING_BATCH_BYTES = 256 << 10
_SEPARATORS = (string.punctuation + string.whitespace).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class TrainingConfig:
    """Each step treats `unseen_share` of the words as never seen, so that the network learns to read characters."""

    hidden: int = 8
    steps: int = 300
    batch_texts: int = 24
    rate: float = 0.04
    embedding_rate: float = 0.1
    unseen_share: float = 0.3
    seed: int = 0


class _Batch:
    """Some texts as windows over their distinct words, with the hashed features of those words."""

    def __init__(self, texts: pa.Array):
        words = WordSpans(
            [text.translate(_TO_SPACES) for text in to_utf8_bytes(pc.utf8_lower(texts))]
        )
        coded = pa.array(words.hashes()).dictionary_encode()
        self.codes = coded.indices.to_numpy()
        self.counts = words.counts
        self.size = len(coded.dictionary)
        self.words = _slots(coded.dictionary.to_numpy())

        example = np.empty(self.size, np.int64)
        example[self.codes] = np.arange(len(self.codes))
        self.lengths = words.ends[example] - words.starts[example]
        self.gram_firsts = np.cumsum(self.lengths) - self.lengths
        # N-grams take in the spaces around a word, and are cut short at the second.
        at = concat_ranges(words.starts[example] - 1, self.lengths)
        room = np.repeat(words.ends[example] + 1, self.lengths) - at
        characters = (
            sliding_uint64_view(words.data)[at] & LOW_BYTE_MASKS[np.minimum(room, 8)]
        )
        sizes = np.array(_NGRAM_BYTES, np.uint64)[:, None]
        self.grams = _slots(
            (characters & LOW_BYTE_MASKS[sizes]) << np.uint64(8) | sizes
        )

        windows = -(-np.maximum(words.counts - WINDOW_WORDS, 0) // WINDOW_STRIDE) + 1
        self.window_firsts = np.cumsum(windows) - windows
        self.allowance = _ALLOWANCE * np.log(np.minimum(windows, _ALLOWANCE_WINDOWS))
        starts = (
            np.repeat(words.firsts, windows)
            + concat_ranges(np.zeros_like(windows), windows) * WINDOW_STRIDE
        )
        places = starts + np.arange(WINDOW_WORDS)[:, None]
        places[places >= np.repeat(words.firsts + words.counts, windows)] = -1
        self.windows = np.append(self.codes, np.int32(self.size))[places]

    def sightings(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slots of every feature, with how many negative and positive texts hold the word that it belongs to."""
        owners = np.repeat(np.arange(len(labels)), self.counts)
        pairs = pc.unique(
            pa.array(self.codes * np.int64(len(labels)) + owners)
        ).to_numpy()
        codes = pairs // len(labels)
        positive = labels[pairs % len(labels)]
        holders = np.array(
            [
                np.bincount(codes[positive == label], minlength=self.size)
                for label in (0, 1)
            ]
        )
        per_gram = np.tile(np.repeat(holders, self.lengths, axis=1), len(_NGRAM_BYTES))
        return np.hstack([self.words, self.grams.reshape(2, -1)]), np.hstack(
            [holders, per_gram]
        ).astype(np.int32)

    def ratio_inputs(self, of_words: np.ndarray, of_grams: np.ndarray) -> np.ndarray:
        """Per word: its own ratio, and the highest among its n-grams. Squaring makes a rare strong one stand out."""
        highest = np.maximum.reduceat(
            of_grams.min(axis=0).max(axis=0), self.gram_firsts
        )
        ratios = np.column_stack([of_words.min(axis=0), highest]).astype(np.float32)
        return ratios * np.abs(ratios)


def _slots(values: np.ndarray) -> np.ndarray:
    """Two places in the table of ratios for each value. The lower ratio counts, so one collision does no harm."""
    shift = np.uint64(64 - _TABLE_BITS)
    return np.array(
        [
            values * factor >> shift
            for factor in (GOLDEN_RATIO_64, np.uint64(0xC2B2AE3D27D4EB4F))
        ],
        np.int32,
    )


@dataclass(frozen=True)
class WindowClassifier:
    """A trained model. It takes about 20 MB, however much it was trained on."""

    network: Weights
    word_embeddings: np.ndarray
    gram_embeddings: np.ndarray
    ratios: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of the label for each text, from all its windows; 0 if it has no words."""
        scores = np.zeros(len(texts))
        for part in text_slices(texts, _SCORING_BATCH_BYTES):
            batch = _Batch(texts[part])
            found = (
                self.ratios.take(slots).astype(np.float32)
                for slots in (batch.words, batch.grams)
            )
            vectors = self._vectors(batch, batch.ratio_inputs(*found))
            worst = np.maximum.reduceat(
                self._logits(vectors, batch.windows), batch.window_firsts
            )
            scores[part] = sigmoid(worst - batch.allowance) * (batch.counts > 0)
        return scores

    def _vectors(self, batch: _Batch, ratio_inputs: np.ndarray) -> np.ndarray:
        """The input of each distinct word, and last a blank one that fills short windows."""
        spelling = np.add.reduceat(
            self.gram_embeddings.take(batch.grams[0, 0] % _EMBEDDING_ROWS, 0),
            batch.gram_firsts,
        )
        spelling /= batch.lengths[:, None]
        whole = self.word_embeddings.take(batch.words[0] % _EMBEDDING_ROWS, 0)
        return np.pad(np.hstack([whole, spelling, ratio_inputs]), [(0, 1), (0, 0)])

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        groups = np.array_split(windows, -(-windows.shape[1] // 1024), axis=1)
        return np.concatenate(
            [
                ForwardPass(self.network, _gather_sequences(vectors, group)).logits
                for group in groups
            ]
        )

    def _learn(
        self,
        batch: _Batch,
        ratio_inputs: np.ndarray,
        labels: np.ndarray,
        unseen: np.ndarray,
        embedding_rate: float,
    ) -> Weights:
        """Move the embeddings against the loss of each text's worst window, and return the network's gradients."""
        vectors = self._vectors(batch, ratio_inputs)
        blanked = np.ix_(unseen, _WHOLE_WORD_INPUTS)
        vectors[blanked] = 0
        per_text = np.split(
            self._logits(vectors, batch.windows), batch.window_firsts[1:]
        )
        worst = batch.windows[
            :, batch.window_firsts + [logits.argmax() for logits in per_text]
        ]
        run = ForwardPass(
            self.network, _gather_sequences(vectors, worst), remember=True
        )
        errors = sigmoid(run.logits - batch.allowance) - labels
        gradients, by_inputs = run.gradients(errors.astype(np.float32) / len(labels))

        change = np.zeros_like(vectors)
        np.add.at(change, worst, -embedding_rate * by_inputs.mT)
        change[blanked] = 0
        used = np.setdiff1d(worst, [batch.size])
        whole, spelling, _ = np.split(
            change[used], [_EMBEDDING_SIZE, 2 * _EMBEDDING_SIZE], axis=1
        )
        lengths = batch.lengths[used]
        grams = batch.grams[0, 0, concat_ranges(batch.gram_firsts[used], lengths)]
        spelling /= lengths[:, None]
        np.add.at(self.word_embeddings, batch.words[0, used] % _EMBEDDING_ROWS, whole)
        np.add.at(
            self.gram_embeddings,
            grams % _EMBEDDING_ROWS,
            np.repeat(spelling, lengths, axis=0),
        )
        return gradients


def _gather_sequences(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(vectors.take(windows, 0).mT)


def train(
    texts: pa.Array, labels: Sequence[int], training: TrainingConfig = TrainingConfig()
) -> WindowClassifier:
    """Fit a model to texts labelled 0 or 1, which should be in random order. The same inputs give the same model."""
    random, labels = np.random.default_rng(training.seed), np.asarray(labels, np.int64)
    count = max(-(-len(labels) // training.batch_texts), min(len(labels), 8))
    members = [np.arange(first, len(labels), count) for first in range(count)]
    seen = np.zeros((2, 1 << _TABLE_BITS), np.int32)

    def tally(features: np.ndarray, holders: np.ndarray) -> None:
        for label in (0, 1):
            held = np.flatnonzero(holders[label])
            for slots in features:
                np.add.at(seen[label], slots[held], holders[label, held])

    for own in members:
        tally(*_Batch(texts.take(own)).sightings(labels[own]))
    totals = seen.sum(axis=1) + 1
    prior = (_PRIOR_COUNT * totals / totals.sum()).astype(np.float32)

    def ratios(features: np.ndarray | slice) -> np.ndarray:
        negative, positive = (
            seen[label][features].astype(np.float32) / prior[label] for label in (0, 1)
        )
        return np.log((1 + positive) / (1 + negative)) / 2

    network = initialize_weights(
        2 * _EMBEDDING_SIZE + _RATIO_INPUTS, training.hidden, random
    )
    table = np.concatenate(
        [ratios(slice(at, at + 65_536)) for at in range(0, seen.shape[1], 65_536)],
        dtype=np.float16,
    )
    model = WindowClassifier(
        network, *np.zeros((2, _EMBEDDING_ROWS, _EMBEDDING_SIZE), np.float32), table
    )
    optimiser = Adam(network)
    for step in range(training.steps):
        own = members[step % count]
        pace = min(1.0, 2 - 2 * step / training.steps)
        batch = _Batch(texts.take(own))
        # A batch must meet the ratios as new texts will, so its own labels are taken out of them.
        features, holders = batch.sightings(labels[own])
        tally(features, -holders)
        ratio_inputs = batch.ratio_inputs(ratios(batch.words), ratios(batch.grams))
        tally(features, holders)
        unseen = np.flatnonzero(random.random(batch.size) < training.unseen_share)
        gradients = model._learn(
            batch, ratio_inputs, labels[own], unseen, pace * training.embedding_rate
        )
        optimiser.step(gradients, pace * training.rate)
    return model
