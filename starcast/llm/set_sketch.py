"""SetSketch (Ertl, VLDB 2021): MinHash minima, stored as their truncated logarithms.

For each register, every element is hashed to an exponentially distributed value. The register
stores ``floor(1 - log_b(minimum))``, so its levels are exponentially spaced and it fits in 16 bits.
Sketches are merged by element-wise maximum. With a base ``b`` near 1, the register collision
probability of two sets approximates their Jaccard similarity, which makes bands of registers
locality-sensitive.
"""

import numpy as np

from starcast.llm.arrays import mix64

NUM_REGISTERS = 240
BASE = 1.001

_RATE = 32.0
_SEARCH_STEPS = 30


def sketch_sets(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a row of registers per set ``hashes[offsets[i]:offsets[i + 1]]``; zeros if empty."""
    non_empty = np.diff(offsets) > 0
    registers = np.zeros((len(non_empty), NUM_REGISTERS), np.uint16)
    if not non_empty.any():
        return registers
    # Registers alternate between a hash's low and high 32 bits, each with its own odd multiplier.
    halves = [
        (hashes >> np.uint64(shift)).astype(np.uint32) | np.uint32(1)
        for shift in (0, 32)
    ]
    multipliers = mix64(np.arange(1, NUM_REGISTERS + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    starts = offsets[:-1][non_empty]
    permuted = np.empty(len(hashes), np.uint32)
    minima = [
        np.minimum.reduceat(
            np.multiply(halves[i % 2], multiplier, out=permuted), starts
        )
        for i, multiplier in enumerate(multipliers)
    ]
    exponential = -np.log1p(np.column_stack(minima) / -(2.0**32)) / _RATE
    registers[non_empty] = np.floor(1 - np.log(exponential) / np.log(BASE)).clip(
        0, 2**16 - 1
    )
    return registers


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge sketches row by row, returning the sketch of each union."""
    return np.maximum(a, b)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sketches with known set cardinalities.

    Uses both the number of equal registers and which sketch is larger in each unequal register.
    """

    def __init__(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ):
        self._outcomes = np.stack([(a > b).sum(1), (a < b).sum(1), (a == b).sum(1)])
        self._shares = np.stack([size_a, size_b]) / (size_a + size_b)

    def log(self, similarity: np.ndarray | float) -> np.ndarray:
        set_diff_fractions = self._shares - self._shares[::-1] * similarity
        prob_greater = -np.log1p(-set_diff_fractions * (BASE - 1) / BASE) / np.log(BASE)
        outcome_probs = np.vstack([prob_greater, 1 - prob_greater.sum(0)])
        return (self._outcomes * np.log(outcome_probs.clip(1e-12))).sum(0)

    def estimate(self) -> np.ndarray:
        """Find maximum-likelihood similarities by ternary search on the concave log-likelihood."""
        high = self._shares.min(0) / self._shares.max(0)
        low = np.zeros_like(high)
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log(left) < self.log(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2
