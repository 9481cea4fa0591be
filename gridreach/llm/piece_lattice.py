"""Batched Viterbi search over a max-plus lattice built from a SentencePiece vocabulary.

Each arc is a piece that matches the text, and the encoding is the maximum-weight path. For a unigram model, an arc's
weight is its piece's score. BPE scores are merge ranks, so summing them is meaningless. However, the BPE encoding is the
only segmentation in which no pair of adjacent pieces would be merged differently in isolation. A BPE arc therefore has
weight zero after a compatible piece and negative infinity otherwise, so the same search reproduces BPE exactly.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from gridreach.llm.batches import code_points, counts_to_offsets

_CODE_POINTS = 0x110000
# Slot count (a prime) of the direct-mapped cache. Each slot holds the latest piece pair that hashed to it.
_PAIR_CACHE_SIZE = 1_048_573


class Paths(NamedTuple):
    """The weight and last piece of the best path to each position. Each span's entries start at its ``origin``."""

    origin: np.ndarray
    weight: np.ndarray
    last: np.ndarray


class Lattice:
    """A segmentation lattice over the pieces that can match text, with a fallback id for unknown characters."""

    def __init__(
        self, vocab: dict[str, int], scores: np.ndarray, unknown: int, *, merging: bool
    ) -> None:
        self.unknown = unknown
        self.longest = max(map(len, vocab))
        self.piece_length = np.ones(len(scores), np.int64)
        self.piece_length[list(vocab.values())] = list(map(len, vocab))
        self._scores = scores
        self._merges = _Merges(vocab, scores) if merging else None
        # Build a trie in which edge n leads to node n + 1.
        edges = {}
        self._piece_at = np.full(1 + sum(map(len, vocab)), -1, np.int32)
        for piece, piece_id in (
            self._merges.attainable if self._merges else vocab
        ).items():
            node = 0
            for character in piece:
                node = edges.setdefault(
                    node * _CODE_POINTS + ord(character), len(edges) + 1
                )
            self._piece_at[node] = piece_id
        self._edges = pd.Index(list(edges))

    def arcs(self, text: str) -> np.ndarray:
        """Return a matrix where ``[p, k]`` is the id of the piece of length ``k + 1`` ending at index ``p``, or -1."""
        codes = np.append(code_points(text), _CODE_POINTS - 1)
        arcs = np.full((len(text), self.longest), -1, np.int32)
        position = np.arange(len(text))
        node = np.zeros(len(text), np.int64)
        for depth in range(self.longest):
            node = self._edges.get_indexer(node * _CODE_POINTS + codes[position]) + 1
            position = position[node > 0]
            node = node[node > 0]
            arcs[position, depth] = self._piece_at[node]
            position += 1
        arcs[arcs[:, 0] < 0, 0] = self.unknown
        return arcs

    def arc_weights(
        self, previous_ids: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        """Return the weight each piece adds to a path ending in the corresponding piece of ``previous_ids``."""
        return (
            self._merges.weights(previous_ids, piece_ids)
            if self._merges
            else self._scores[piece_ids]
        )

    def best_paths(
        self,
        arcs: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        previous_ids: np.ndarray,
    ) -> Paths:
        """Run the Viterbi forward pass, vectorised over multiple spans of the text."""
        offsets = counts_to_offsets(lengths + 1)
        paths = Paths(
            offsets[:-1],
            np.zeros(offsets[-1]),
            np.repeat(previous_ids.astype(np.int32), lengths + 1),
        )
        active_spans = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active_spans = active_spans[lengths[active_spans] >= step]
            positions = paths.origin[active_spans] + step
            incoming_arcs = arcs[starts[active_spans] + (step - 1), :step]
            arc_indices = np.flatnonzero(incoming_arcs >= 0)
            (span, depth), piece_ids = np.divmod(
                arc_indices, incoming_arcs.shape[1]
            ), incoming_arcs.take(arc_indices)
            target = positions[span]
            totals = paths.weight[target - depth - 1] + self.arc_weights(
                paths.last[target - depth - 1], piece_ids
            )
            # Each span's arcs start with its single-character arc.
            paths.weight[positions] = best = np.maximum.reduceat(
                totals, np.flatnonzero(depth == 0)
            )
            best_arcs = np.flatnonzero(totals == best[span])
            paths.last[target[best_arcs]] = piece_ids[best_arcs]
        return paths

    def segment(self, text: str, lengths: np.ndarray) -> np.ndarray:
        """Encode consecutive spans independently, returning the id of the piece ending at each character, or -1."""
        starts = counts_to_offsets(lengths)[:-1]
        paths = self.best_paths(
            self.arcs(text), starts, lengths, np.full(len(starts), self.unknown)
        )
        segmentation = np.full(len(text), -1, np.int32)
        origin = paths.origin
        while (active := lengths > 0).any():
            starts = starts[active]
            origin = origin[active]
            lengths = lengths[active]
            segmentation[starts + lengths - 1] = piece_ids = paths.last[
                origin + lengths
            ]
            lengths = lengths - self.piece_length[piece_ids]
        return segmentation


class _Merges:
    """The BPE merge sequence of each piece, used to check whether two pieces can be adjacent."""

    def __init__(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        self.attainable: dict[str, int] = {}
        self._size, self._remembered = len(scores), None
        # Indexed by [piece id, merges applied]: the first and last symbols, and the score of the next merge.
        shape = (self._size, max(map(len, vocab)))
        self._first, self._last = (
            np.indices(shape, np.int32)[0].copy() for _ in range(2)
        )
        self._next_score = np.full(shape, -np.inf, np.float32)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in vocab.items()
        }
        merge_scores = {}
        for piece, piece_id in vocab.items():
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    merge_scores[
                        vocab[piece[:split]] * self._size + vocab[piece[split:]]
                    ] = piece_scores[piece]
            if all(character in vocab for character in piece) and self._trace(
                piece, vocab, piece_scores
            ):
                self.attainable[piece] = piece_id
        self._joins = pd.Index(list(merge_scores))
        self._join_score = np.float32([*merge_scores.values(), -np.inf])

    def weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return zero where BPE encodes a pair's concatenated text as the same two pieces, else negative infinity."""
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1)
        # A cache entry packs the pair key with a low bit that is set if the two pieces stay unmerged.
        pair_keys = left.astype(np.int64) * self._size + right
        entries = self._remembered.take(pair_keys % _PAIR_CACHE_SIZE)
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            inverse, new_keys = pd.factorize(pair_keys[cache_misses])
            new_entries = new_keys << 1 | self._stay_apart(
                *np.divmod(new_keys, self._size)
            )
            entries[cache_misses], self._remembered[new_keys % _PAIR_CACHE_SIZE] = (
                new_entries[inverse],
                new_entries,
            )
        return np.array([-np.inf, 0.0]).take(entries & 1)

    def _trace(
        self, piece: str, vocab: dict[str, int], piece_scores: dict[str, float]
    ) -> bool:
        """Record a piece's merges (highest score first, leftmost on ties) and return whether they produce the piece."""
        piece_id, symbols = vocab[piece], list(piece)
        for step in range(len(piece) - 1):
            pair_scores = [
                piece_scores.get(first + second, -np.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(pair_scores)) == -np.inf:
                return False
            self._first[piece_id, step], self._last[piece_id, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            self._next_score[piece_id, step] = best_score
            pos = pair_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return True

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Interleave the merge sequences of each pair and check that no merge across their boundary takes priority."""
        compatible, pair_indices = np.ones(len(left), bool), np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pair_indices):
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            boundary_key = (
                self._last[left, left_step].astype(np.int64) * self._size
                + self._first[right, right_step]
            )
            boundary_score = self._join_score[self._joins.get_indexer(boundary_key)]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            compatible[pair_indices[merged]] = False
            left_step, right_step = left_step + (
                left_score >= right_score
            ), right_step + (left_score < right_score)
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            pair_indices, left, right, left_step, right_step = (
                x[active] for x in (pair_indices, left, right, left_step, right_step)
            )
        return compatible
