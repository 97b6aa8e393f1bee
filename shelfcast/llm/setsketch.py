"""SetSketch (Ertl, VLDB 2021): a mergeable, locality-sensitive set sketch with compact registers.

Each element generates an increasing sequence of exponentially spaced values, assigned to random registers. Each
register stores its minimum value, quantized to `floor(1 - log(value, BASE))`, which fits in 16 bits.
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.words import GOLDEN_RATIO_64, mix

# With these parameters, registers neither overflow nor stay 0 for sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")

_VALUES_PER_BATCH = 1 << 15


def build_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set. `elements` holds the concatenated 64-bit hashes of all sets.

    An element is pruned once its values can no longer lower any register, which happens immediately in large sets.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_values = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        n_steps = min(max(_VALUES_PER_BATCH // len(elements), 1), n_draws + 1)
        bits = mix(
            elements
            + GOLDEN_RATIO_64
            * np.arange(n_draws + 1, n_draws + n_steps + 1, dtype=np.uint64)[:, None]
        )
        values = np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40) / (
            -RATE * n_registers
        )
        values[0] += last_values
        for step in range(1, n_steps):
            values[step] += values[step - 1]
        register_indices = set_ids * n_registers + (
            (bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
        n_draws = n_draws + n_steps
    return (
        np.floor(1 - np.log(minima) / np.log(BASE))
        .clip(0, np.iinfo(REGISTER_DTYPE).max)
        .astype(REGISTER_DTYPE)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into a sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_cardinality(sketches: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of each set from its sketch."""
    return (1 - 1 / BASE) / (
        RATE * np.log(BASE) * np.mean(BASE ** -sketches.astype(float), axis=-1)
    )


class SketchComparison:
    """Joint estimator of the Jaccard similarity between a query set and each candidate set.

    Counts the registers where the query sketch is greater than, less than or equal to the candidate's. Combined with
    the known set sizes, these counts are more informative than the fraction of equal registers alone.
    """

    def __init__(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ):
        self._greater = (query > candidates).sum(axis=1)
        self._smaller = (query < candidates).sum(axis=1)
        self._equal = len(query) - self._greater - self._smaller
        self._own_share = query_size / (query_size + candidate_sizes)

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        u, v = self._own_share, 1 - self._own_share
        set_differences = np.array([u - v * jaccard, v - u * jaccard]).clip(1e-300)
        p_greater, p_smaller = -np.log1p(-set_differences * (1 - 1 / BASE)) / np.log(
            BASE
        )
        p_equal = (1 - p_greater - p_smaller).clip(1e-300)
        return (
            self._greater * np.log(p_greater)
            + self._smaller * np.log(p_smaller)
            + self._equal * np.log(p_equal)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood Jaccard estimate, using the closed form valid for `BASE` close to 1."""
        u, v = self._own_share, 1 - self._own_share
        u_term = u * u * (self._equal + self._smaller)
        v_term = v * v * (self._equal + self._greater)
        sqrt_discriminant = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._smaller * self._greater * (u * v) ** 2
        )
        return (u_term + v_term - sqrt_discriminant) / (
            2 * (self._equal + self._smaller + self._greater) * u * v
        )

    def may_reach(self, threshold: float, alpha: float) -> np.ndarray:
        """Return False where a likelihood ratio test rules out `threshold`. The false negative rate is about `alpha`."""
        mle = self.estimate()
        return (mle >= threshold) | (
            self.log_likelihood(threshold) - self.log_likelihood(mle) > np.log(alpha)
        )
