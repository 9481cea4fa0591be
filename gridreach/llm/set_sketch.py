"""Word shingling and SetSketch signatures (Ertl, 2021) for estimating text similarity."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridreach.llm.batches import (
    counts_to_offsets,
    ragged_range,
    splitmix64,
    split_words,
)

# A 16-bit register holds floor(1 - log(minimum) / log(_BASE)), for the minimum of exponential samples of rate _RATE.
# These parameters cover any set size that a text can produce.
_BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = 2**16 - 1
_MAX_DRAWS_PER_BATCH = 64
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BISECTIONS = 10


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text.

    Words are split on ASCII whitespace and ASCII-lowercased. A non-blank text with fewer than ``shingle_size`` words
    produces one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_counts = np.bincount(words.owner, minlength=len(texts))
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.zeros(len(words.owner) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words.owner)) + shingle_size * words.owner] = hashes[
        words.index
    ]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = ragged_range(
        counts_to_offsets(word_counts + shingle_size)[:-1], shingle_counts
    )
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_size):
        shingles = splitmix64(shingles + padded[starts + i])

    offsets = counts_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first_occurrence], np.diff(
        counts_to_offsets(is_first_occurrence)[offsets]
    )


@dataclass(frozen=True)
class SetSketch:
    """Builds sketches of ``bands * band_registers`` registers. The sketch of a union is the element-wise maximum.

    Two sets match in a register with probability close to their Jaccard similarity. With the defaults, a pair with
    similarity 0.8 shares no LSH band with a probability of about five in a million.
    """

    bands: int = 40
    band_registers: int = 6

    @property
    def size(self) -> int:
        """The number of registers."""
        return self.bands * self.band_registers

    def registers(self, hashes: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set from the sets' concatenated element hashes.

        Each element seeds an ascending sequence of exponentially spaced points, each assigned to a register. Sampling
        stops once a point exceeds every register's minimum, so most elements of a large set draw a single point.
        """
        minima = np.full((len(set_sizes), self.size), np.inf)
        set_idx = np.repeat(np.arange(len(set_sizes)), set_sizes)
        last_points, drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            draws = min(1 + drawn // 2, _MAX_DRAWS_PER_BATCH)
            bits = splitmix64(
                hashes
                + _GOLDEN_GAMMA
                * np.arange(drawn, drawn + draws, dtype=np.uint64)[:, None]
            )
            points = last_points - np.log(
                ((bits >> 24).view(np.int64) + 0.5) / 2**40
            ).cumsum(axis=0)
            register_idx = ((bits & 0xFFFFFF).view(np.int64) * self.size) >> 24
            np.minimum.at(
                minima.ravel(),
                (set_idx * self.size + register_idx).ravel(),
                points.ravel(),
            )
            active = points[-1] < minima.max(axis=1)[set_idx]
            hashes = hashes[active]
            set_idx = set_idx[active]
            last_points = points[-1, active]
            drawn = drawn + draws
        levels = np.floor(1 - np.log(minima / (_RATE * self.size)) / np.log(_BASE))
        return np.clip(levels, 0, _MAX_REGISTER_VALUE).astype(np.uint16)

    def band_digests(self, registers: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash for each LSH band of each sketch."""
        digests = np.zeros((len(registers), self.bands), np.uint64)
        for i in range(self.band_registers):
            digests = splitmix64(digests + registers[:, i :: self.band_registers])
        return digests


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for pairs of sets, given their registers and sizes.

    The counts of greater, lesser and equal registers follow a multinomial distribution. The log-likelihood is concave
    in the similarity, so bisection on its derivative finds the maximum.
    """
    num_greater = np.count_nonzero(left > right, axis=1)
    num_less = np.count_nonzero(left < right, axis=1)
    unequal = np.stack([num_greater, num_less])
    equal = left.shape[1] - num_greater - num_less
    ratios = np.stack([left_size, right_size]) / (left_size + right_size)
    low = np.zeros(len(left))
    high = ratios.min(axis=0) / ratios.max(axis=0)
    for _ in range(_BISECTIONS):
        jaccard = (low + high) / 2
        log_arg = 1 - (1 - 1 / _BASE) * (ratios - ratios[::-1] * jaccard)
        probs = -np.log(log_arg) / np.log(_BASE)
        is_increasing = (
            ratios[::-1] / log_arg * (equal / (1 - probs.sum(axis=0)) - unequal / probs)
        ).sum(axis=0) > 0
        low = np.where(is_increasing, jaccard, low)
        high = np.where(is_increasing, high, jaccard)
    return (low + high) / 2
