"""SetSketch registers (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each element seeds an ascending sequence of exponentially spaced points, and each point is assigned to one register. A
register stores its minimum point as a two-byte truncated logarithm. As with MinHash, the probability that two registers
match approximates the Jaccard similarity. As with HyperLogLog, the sketch of a union is the element-wise maximum.
"""

import numpy as np

from tripmart.llm.blocks import GOLDEN_RATIO, mix64

# Sets with a similarity of 0.8 share no band with probability (1 - 0.8 ** 6) ** 42, or three in a million.
BANDS = 42
BAND_WIDTH = 6
REGISTERS = BANDS * BAND_WIDTH
REGISTER_TYPE = np.dtype("<u2")

# The paper's settings for two-byte registers, which cover sets of 1 to 10 ** 18 elements.
BASE = 1.001
RATE = 20.0

# Prune a pair only if its maximum-likelihood similarity is over e ** 12 times as likely as the threshold.
MAX_LOG_LIKELIHOOD_RATIO = 12.0

_ELEMENTS_PER_BATCH = 2**17


def _sketch_batch(hashes: np.ndarray, set_ids: np.ndarray, n_sets: int) -> np.ndarray:
    minima = np.full((n_sets, REGISTERS), np.inf)
    last_points, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = np.arange(n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64)
        n_drawn += len(steps)
        random_bits = mix64(hashes + (steps[:, None] + 1) * GOLDEN_RATIO)
        spacings = -np.log(((random_bits >> 16).view(np.int64) + 0.5) / 2**48)
        points = last_points + np.cumsum(spacings, axis=0)
        register_ids = ((random_bits & 0xFFFF) * REGISTERS >> 16).view(np.int64)
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * REGISTERS + register_ids).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
    levels = np.floor(1 - np.log(minima / (RATE * REGISTERS)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the registers of two sets into the registers of their union."""
    return np.maximum(left, right)


def sketch(hashes: np.ndarray, set_ids: np.ndarray, n_sets: int) -> np.ndarray:
    """Compute the registers of ``n_sets`` sets from each element's 64-bit hash and set index.

    Sampling stops for an element once its points exceed all minima of its set, so large sets need only one or two
    points per element. Large inputs are sketched in batches and merged.
    """
    registers = np.zeros((n_sets, REGISTERS), REGISTER_TYPE)
    for start in range(0, len(hashes), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        registers = merge(
            registers, _sketch_batch(hashes[batch], set_ids[batch], n_sets)
        )
    return registers


class JointEstimate:
    """Maximum-likelihood Jaccard similarity between one set and each of several others, given their cardinalities."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ) -> None:
        self._higher = (registers > other_registers).sum(axis=1)
        self._lower = (registers < other_registers).sum(axis=1)
        self._share = size / (size + other_sizes)
        grid = np.linspace(0, 1, 51)[:, None] * np.minimum(
            size / other_sizes, other_sizes / size
        )
        self.similarity = grid[
            self._log_likelihood(grid).argmax(axis=0), np.arange(len(other_registers))
        ]

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_higher_register(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_higher = prob_higher_register(self._share)
        p_lower = prob_higher_register(1 - self._share)
        p_equal = np.maximum(1 - p_higher - p_lower, 1e-12)
        n_equal = REGISTERS - self._higher - self._lower
        return (
            self._higher * np.log(p_higher)
            + self._lower * np.log(p_lower)
            + n_equal * np.log(p_equal)
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Flag the pairs worth verifying, i.e. those whose similarity is plausibly at least ``threshold``."""
        log_ratio = self._log_likelihood(self.similarity) - self._log_likelihood(
            threshold
        )
        return (self.similarity >= threshold) | (log_ratio <= MAX_LOG_LIKELIHOOD_RATIO)
