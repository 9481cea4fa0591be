"""Arrow and NumPy helpers for vectorised, memory-bounded processing within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1024**2
# Per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 512


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in input order. ``index`` points into ``vocabulary``, ``owner`` into the input texts."""

    vocabulary: pa.Array
    index: np.ndarray
    owner: np.ndarray


def bounded_ranges(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices with total weight at most ``limit``. An oversized item gets its own slice."""
    cumulative_weights = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + limit, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_ranges(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices small enough to expand into character arrays. ``texts`` must not contain nulls."""
    return bounded_ranges(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES, max_bytes
    )


def release_freed_buffers() -> None:
    """Release unused Arrow memory to the OS. Otherwise the worker holds it, unavailable to NumPy or the executor."""
    pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words, so each distinct word can be processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hashed_ngrams(
    strings: pa.Array, sizes: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, hash all character n-grams into ``2**bits`` buckets and yield (string indices, bucket ids)."""
    codes = code_points("".join(strings.to_pylist()))
    row_indices = np.repeat(
        np.arange(len(strings), dtype=np.uint32), pc.utf8_length(strings).to_numpy()
    )
    hashes = np.full(len(codes), 0x811C9DC5, np.uint32)
    for size in range(1, sizes.stop):
        end_codes = codes[size - 1 :]
        end_row_indices = row_indices[size - 1 :]
        hashes = (hashes[: len(end_codes)] ^ end_codes) * np.uint32(0x85EBCA6B)
        hashes ^= hashes >> 15
        if size in sizes:
            is_same_row = row_indices[: len(end_codes)] == end_row_indices
            yield end_row_indices[is_same_row], (
                (hashes * np.uint32(0xC2B2AE35)) >> (32 - bits)
            )[is_same_row]
