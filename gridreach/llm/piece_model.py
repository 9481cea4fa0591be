"""SentencePiece model wrapper for batch encoding, decoding and computing per-chunk transfer matrices."""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gridreach.llm.batches import bounded_ranges, code_points, counts_to_offsets
from gridreach.llm.piece_lattice import Lattice

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
# A Unicode noncharacter, used as a separator because no piece contains it.
_BARRIER = "\U0010ffff"
_UNKNOWN_PENALTY = 10.0
_PATH_CELLS_PER_BATCH = 4_000_000
_CACHE_BYTES = 8 * 1024**2


class Chunk(NamedTuple):
    """The slice ``text[begin:end]``, with enough surrounding context for any piece that crosses its boundaries."""

    text: str
    begin: int
    end: int


class Transfer(NamedTuple):
    """Best path weights between a chunk's entry and exit states, and how far each exit state extends past its end.

    A state at a boundary is a piece that covers the last character before that boundary.
    """

    matrix: np.ndarray
    overhangs: np.ndarray


class _States(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class PieceModel:
    """A BPE or unigram model without user-defined symbols. SentencePiece provides the vocabulary and normalisation.

    An out-of-vocabulary character falls back to byte pieces if the model has them, or to one unknown id otherwise.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._processor = model = SentencePieceProcessor(model_proto=model_proto)
        vocab = [model.id_to_piece(idx) for idx in range(model.vocab_size())]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = {
            piece: idx
            for idx, piece in enumerate(vocab)
            if not any(check(idx) for check in special_checks)
        }
        scores = np.array([model.get_score(idx) for idx in range(len(vocab))])
        scores[model.unk_id()] = scores.min() - _UNKNOWN_PENALTY
        self._lattice = Lattice(
            pieces, scores, model.unk_id(), merging=not _is_unigram(model)
        )
        self._byte_ids = {
            int(piece[1:-1], 16): idx
            for idx, piece in enumerate(vocab)
            if model.is_byte(idx)
        }
        self._prefix = " " if model.normalize("a").startswith(_SPACE) else ""

        surfaces = [
            piece.replace(_SPACE, " ").encode() if piece in pieces else b""
            for piece in vocab
        ]
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, idx in self._byte_ids.items():
            surfaces[idx] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())

        # Lookup table of the adjacent byte pairs that can occur within a piece or a character.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        firsts, seconds = (
            b"".join(piece.encode()[part] for piece in pieces)
            for part in (slice(-1), slice(1, None))
        )
        self._joinable[list(firsts), list(seconds)] = True
        self._remembered = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, by default from ``TOKENIZER_DIR``. Executors do not need a copy of the file."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length in characters."""
        return self._lattice.longest

    def normalise(self, text: str) -> str:
        """Return the normalised text that pieces are matched against."""
        return self._processor.normalize(text)

    def encode(self, normalised_texts: pa.Array) -> pa.ListArray:
        """Encode each text as the token ids on its best lattice path.

        Every path passes through the positions that no piece can span, so texts are split into segments at those
        positions and each distinct segment is encoded once.
        """
        data, offsets = _get_string_buffers(normalised_texts)
        split_points = self._cuts(data, offsets)
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(split_points) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_distinct(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(split_points, offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode lists of token ids. Null and out-of-range ids decode as unknown, and invalid UTF-8 as U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._lattice.unknown,
        )
        data, offsets = _get_string_buffers(self._surfaces.take(valid_ids))
        parts = np.split(
            data,
            offsets[counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )[1:-1]
        return [
            part.tobytes().decode(errors="replace").removeprefix(self._prefix)
            for part in parts
        ]

    def chunks(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Normalise and split a text at fixed offsets, ignoring piece boundaries. The last chunk gets the remainder."""
        text, margin = self.normalise(text), self.longest_piece
        starts = range(0, max(len(text) - chunk_chars + 1, 1), chunk_chars)
        bounds = (
            (max(start - margin, 0), start, end)
            for start, end in zip(starts, [*starts[1:], len(text)])
        )
        return [
            Chunk(text[offset : end + margin], start - offset, end - offset)
            for offset, start, end in bounds
        ]

    def transfers(self, chunks: Sequence[Chunk]) -> Iterator[Transfer]:
        """Yield each chunk's transfer matrix, up to a constant. Each entry state is one lane of a vectorised search."""
        chunks, lattice = [
            self._without_interior(chunk) for chunk in chunks
        ], self._lattice
        arcs = lattice.arcs("".join(_BARRIER + chunk.text for chunk in chunks))
        offsets = counts_to_offsets([1 + len(chunk.text) for chunk in chunks])[:-1] + 1
        begins = offsets + [chunk.begin for chunk in chunks]
        ends = offsets + [chunk.end for chunk in chunks]
        entry_states = [self._states(arcs, begin) for begin in begins]
        counts = np.array([len(states.piece) for states in entry_states])
        for batch in bounded_ranges(counts * (ends - begins), _PATH_CELLS_PER_BATCH):
            lanes = _States(
                *map(np.concatenate, zip(*entry_states[batch], strict=True))
            )
            paths = lattice.best_paths(
                arcs,
                lanes.end,
                np.repeat(ends[batch], counts[batch]) - lanes.end,
                lanes.piece,
            )
            shifts = np.split(paths.origin - lanes.end, np.cumsum(counts[batch])[:-1])
            for end, shift in zip(ends[batch], shifts, strict=True):
                exit_states = self._states(arcs, end)
                prev_idx = (shift[:, None] + exit_states.start).ravel()
                exit_weights = lattice.arc_weights(
                    paths.last[prev_idx], np.tile(exit_states.piece, len(shift))
                )
                yield Transfer(
                    (paths.weight[prev_idx] + exit_weights).reshape(len(shift), -1),
                    exit_states.end - end,
                )

    def _states(self, arcs: np.ndarray, boundary: int) -> _States:
        boundary_arcs = arcs[boundary - 1 : boundary - 1 + self.longest_piece]
        overhang, length_idx = np.nonzero(np.triu(boundary_arcs >= 0))
        return _States(
            boundary + overhang - length_idx - 1,
            boundary + overhang,
            boundary_arcs[overhang, length_idx],
        )

    def _without_interior(self, chunk: Chunk) -> Chunk:
        """Drop the text between the first and last interior split points, as it adds the same weight to every path."""
        body = chunk.text[chunk.begin : chunk.end].encode()
        split_points = self._cuts(
            np.frombuffer(body, np.uint8), np.array([0, len(body)])
        )
        if len(split_points) < 4:
            return chunk
        rest = (
            body[: split_points[1]].decode()
            + _BARRIER
            + body[split_points[-2] :].decode()
        )
        return Chunk(
            chunk.text[: chunk.begin] + rest + chunk.text[chunk.end :],
            chunk.begin,
            chunk.begin + len(rest),
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split points: the given byte offsets plus every position that no piece can span."""
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _encode_distinct(self, segments: pa.Array) -> pa.ListArray:
        """Encode distinct segments. The cache keeps the earliest seen, which tend to include the frequent ones."""
        cached_segments, ids = self._remembered
        indices = pc.index_in(segments, cached_segments).fill_null(-1).to_numpy().copy()
        new_segments = segments.filter(indices < 0)
        indices[indices < 0] = len(cached_segments) + np.arange(len(new_segments))
        ids = pa.concat_arrays([ids, self._search(new_segments)])
        if cached_segments.nbytes + new_segments.nbytes <= _CACHE_BYTES:
            self._remembered = pa.concat_arrays([cached_segments, new_segments]), ids
        return ids.take(indices)

    def _search(self, segments: pa.Array) -> pa.ListArray:
        text = _get_string_buffers(segments)[0].tobytes().decode()
        lengths = pc.utf8_length(segments).to_numpy()
        # Reserve four slots per character, enough for UTF-8 byte fallback.
        slots = np.full((len(text), 4), -1, np.int32)
        slots[:, 0] = self._lattice.segment(text, lengths)
        if self._byte_ids and len(
            unknown_idx := np.flatnonzero(slots[:, 0] == self._lattice.unknown)
        ):
            unique_codes, inverse = np.unique(
                code_points(text)[unknown_idx], return_inverse=True
            )
            fallback_ids = [
                [self._byte_ids[byte] for byte in chr(code).encode()]
                for code in unique_codes
            ]
            slots[unknown_idx] = np.array(
                [ids + [-1] * (4 - len(ids)) for ids in fallback_ids]
            )[inverse]
        filled_idx = np.flatnonzero(slots >= 0)
        offsets = np.searchsorted(filled_idx, 4 * counts_to_offsets(lengths)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, slots.take(filled_idx))


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the string offsets into it."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
