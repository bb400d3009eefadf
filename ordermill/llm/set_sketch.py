"""Word shingling and SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element draws an exponentially distributed value per register. A register stores only the truncated
logarithm of the minimum, in one byte. The register collision probability of two sets is at least their
Jaccard similarity, and the sketch of a union is the element-wise maximum of the sketches.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash

NUM_REGISTERS = 256
_BASE = 1.2
_RATE = 20.0
_MAX_REGISTER_VALUE = 255
_BISECTION_STEPS = 8

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_shingles(text: str | None, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``shingle_size``-word shingles, after ASCII lowercasing.

    Text shorter than ``shingle_size`` produces one shingle. Text with no words produces none.
    """
    words = (text or "").encode().lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    shingle_size = min(shingle_size, len(words))
    num_shingles = len(words) - shingle_size + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        hashes = hashes * _INCREMENT + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(_mix64(hashes))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the SetSketch registers for a set of 64-bit hashes. An empty set returns all zeros.

    Each element generates its values in ascending order, as exponentially spaced points assigned to random
    registers. Generation stops once the points exceed every register's minimum, so most elements of a large
    set need only one point.
    """
    minima = np.full(NUM_REGISTERS, np.inf)
    states = elements
    last_points = np.zeros(len(elements))
    while len(states):
        steps = np.arange(
            1, math.ceil(8 * NUM_REGISTERS / len(elements)) + 1, dtype=np.uint64
        )
        states = states + (steps * _INCREMENT)[:, None]
        bits = _mix64(states)
        points = -np.log(((bits >> 11) + 1) * 2.0**-53) / (_RATE * NUM_REGISTERS)
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        np.minimum.at(
            minima, (bits % NUM_REGISTERS).astype(np.intp).ravel(), points.ravel()
        )
        is_active = points[-1] < minima.max()
        states = states[-1, is_active]
        last_points = points[-1, is_active]
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(_BASE)), 0, _MAX_REGISTER_VALUE
    ).astype(np.uint8)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(first, second)


def band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
    match_prob = math.log(1 + similarity * (_BASE - 1), _BASE)
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - match_prob**width) ** (NUM_REGISTERS // width) <= max_miss_rate
        ),
        default=1,
    )


def estimate_similarity(
    registers: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity between one set and each of several others by maximum likelihood.

    The likelihood depends on the set cardinalities and on how many registers are greater, less and equal.
    The log-likelihood is concave, so its maximum is found by bisection on the derivative.
    """
    greater = np.count_nonzero(registers > others, axis=1)
    less = np.count_nonzero(registers < others, axis=1)
    unequal = np.stack([greater, less])
    equal = NUM_REGISTERS - greater - less
    relative_size = size / (size + other_sizes)
    relative_sizes = np.stack([relative_size, 1 - relative_size])
    similarity = step = relative_sizes.min(axis=0) / relative_sizes.max(axis=0) / 2
    for _ in range(_BISECTION_STEPS):
        log_arg = 1 - (relative_sizes - relative_sizes[::-1] * similarity) * (
            1 - 1 / _BASE
        )
        probs = -np.log(log_arg) / math.log(_BASE)
        decay_rates = relative_sizes[::-1] / log_arg
        slope = equal * decay_rates.sum(axis=0) / (1 - probs.sum(axis=0)) - (
            unequal * decay_rates / probs
        ).sum(axis=0)
        step = step / 2
        similarity = similarity + np.copysign(step, slope)
    return similarity


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
