"""Split sequential CSV streams, such as zip members, into records one block at a time.

This runs on Arrow arrays in the task that decompresses the stream, so the task emits only matching records.

Lines are merged only if they form a well-formed record with the header's field count. Otherwise the opening quote is
treated as unmatched: its line becomes one malformed record, and parsing resumes normally on the next line.
"""

import codecs
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridreach.functions.csv_text import ENDS_INSIDE_QUOTES
from gridreach.regions import Box
from gridreach.schemas import COORDINATES
from gridreach.sources.sifting import RecordValidator, unquoted_fields

BLOCK_BYTES = 4 * 1024**2
_ENDS_INSIDE_QUOTES = re.compile(ENDS_INSIDE_QUOTES)

StreamOpener = Callable[[], BinaryIO]
NumberedLine = tuple[int, str]


class _LineBlock(NamedTuple):
    """A block's first line number, its lines with terminators, and the lines that may open or close a quoted field."""

    first: int
    lines: pa.Array
    quoting: list[NumberedLine]


class CsvStream:
    """Single-pass CSV reader. ``records`` and ``sifter`` cover the whole stream once :meth:`inside` is exhausted."""

    def __init__(self, opener: StreamOpener, block_bytes: int = BLOCK_BYTES) -> None:
        blocks = filter(len, _iter_record_blocks(opener, block_bytes))
        first_block = next(blocks, pa.array([""]))
        self._blocks = chain([first_block[1:]], blocks)
        self.sifter = RecordValidator(unquoted_fields(first_block[0].as_py()) or [])
        self.records = 0

    def inside(self, bbox: Box | None) -> Iterator[tuple[np.ndarray, pa.ChunkedArray]]:
        """Yield the 1-based numbers and text of the records inside ``bbox``.

        Without a bounding box or coordinate columns, records are only counted.
        """
        for block in self._blocks:
            if bbox is not None and set(COORDINATES) <= set(self.sifter.header):
                mask = self.sifter.inside(block, bbox)
                yield self.records + 1 + np.flatnonzero(mask), pc.ascii_rtrim(
                    block.filter(mask), "\r\n"
                )
            self.records += len(block)


def _iter_record_blocks(
    opener: StreamOpener, block_bytes: int
) -> Iterator[pa.ChunkedArray]:
    """Yield blocks of records, including the header. Each record keeps its single-character terminator."""
    lookahead = _QuoteLookahead(_iter_line_blocks(opener, block_bytes))
    field_count = None
    # Buffered lines of the current multiline record, and the line number where it ends.
    buffered_lines, record_end = [], -1
    for block, next_block in pairwise(
        chain(_prefetch_blocks(_iter_line_blocks(opener, block_bytes)), [None])
    ):
        chunks, offset = [], 0
        for quote_index, (line_no, line) in enumerate(block.quoting):
            line_index = line_no - block.first
            if line_no == record_end:
                chunks.append(
                    pa.array(
                        [
                            "".join(
                                buffered_lines
                                + block.lines[offset : line_index + 1].to_pylist()
                            )
                        ],
                        pa.large_string(),
                    )
                )
                buffered_lines, offset = [], line_index + 1
            elif line_no > record_end and _ENDS_INSIDE_QUOTES.fullmatch(line):
                field_count = field_count or _count_header_fields(
                    [*chunks, block.lines[offset:line_index]]
                )
                next_quote_lines = (
                    block.quoting[index]
                    for index in range(quote_index + 1, len(block.quoting))
                )
                if (
                    end_line := _find_record_end(
                        line,
                        chain(next_quote_lines, lookahead.from_block(next_block)),
                        field_count,
                    )
                ) is not None:
                    chunks.append(block.lines[offset:line_index])
                    offset, record_end = line_index, end_line
        if record_end >= block.first + len(block.lines):
            buffered_lines += block.lines[offset:].to_pylist()
        else:
            chunks.append(block.lines[offset:])
        field_count = field_count or _count_header_fields(chunks)
        yield _drop_blank_lines(chunks)


def _drop_blank_lines(chunks: list[pa.Array]) -> pa.ChunkedArray:
    lines = pa.chunked_array(chunks, pa.large_string())
    return lines.filter(pc.greater(pc.binary_length(lines), 1))


def _count_header_fields(chunks: list[pa.Array]) -> int | None:
    header = _drop_blank_lines(chunks)[:1].to_pylist()
    return len(unquoted_fields(header[0]) or header) if header else None


def _find_record_end(
    first_line: str, next_quote_lines: Iterable[NumberedLine], field_count: int | None
) -> int | None:
    """Return the last line number of a multiline record, or ``None`` if the opening quote yields no valid record.

    Each line in ``next_quote_lines`` closes a field, so at most ``field_count`` of them are inspected.
    """
    record = first_line
    for closed_fields, (line_no, line) in enumerate(next_quote_lines, start=1):
        record += line
        if (
            not _ENDS_INSIDE_QUOTES.fullmatch('"' + line)
            or closed_fields == field_count
        ):
            fields = unquoted_fields(record)
            return line_no if fields and field_count in (None, len(fields)) else None
    return None


class _QuoteLookahead:
    """Unbounded lookahead for quotes, using a second read of the stream that starts only when needed."""

    def __init__(self, blocks: Iterator[_LineBlock]) -> None:
        self._unseen = (line for block in blocks for line in block.quoting)
        self._seen: deque[NumberedLine] = deque()

    def from_block(self, block: _LineBlock | None) -> Iterator[NumberedLine]:
        """Yield the ``quoting`` lines from ``block`` onwards. Successive calls must not go back to an earlier block."""
        if block is None:
            return
        yield from block.quoting
        next_block_start = block.first + len(block.lines)
        while self._seen and self._seen[0][0] < next_block_start:
            self._seen.popleft()
        yield from list(self._seen)
        for line in self._unseen:
            if line[0] >= next_block_start:
                self._seen.append(line)
                yield line


def _iter_line_blocks(opener: StreamOpener, block_bytes: int) -> Iterator[_LineBlock]:
    """Yield blocks of lines, splitting on both CR and LF. The blank line produced by CRLF is not a record."""
    first_line_no = 0
    for chunk in _iter_line_aligned_chunks(opener, block_bytes):
        if not chunk.isascii():
            chunk = (
                (chunk if first_line_no else chunk.removeprefix(codecs.BOM_UTF8))
                .decode(errors="replace")
                .encode()
            )
        data = np.frombuffer(chunk, np.uint8)
        candidate_positions = np.flatnonzero(data <= ord('"'))
        offsets = np.append(
            0,
            candidate_positions[np.isin(data[candidate_positions], list(b"\r\n"))] + 1,
        )
        lines = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(chunk)
        )
        # Only an odd-length run of quotes opens or closes a field.
        quote_positions = candidate_positions[data[candidate_positions] == ord('"')]
        run_starts = np.flatnonzero(np.diff(quote_positions, prepend=-2) > 1)
        odd_run_starts = run_starts[
            np.diff(run_starts, append=len(quote_positions)) % 2 == 1
        ]
        line_indices = np.unique(
            np.searchsorted(offsets, quote_positions[odd_run_starts], "right") - 1
        )
        yield _LineBlock(
            first_line_no,
            lines,
            list(
                zip(
                    (first_line_no + line_indices).tolist(),
                    lines.take(line_indices).to_pylist(),
                    strict=True,
                )
            ),
        )
        first_line_no += len(lines)


def _iter_line_aligned_chunks(
    opener: StreamOpener, block_bytes: int
) -> Iterator[bytes]:
    """Yield the stream in chunks that end with a line terminator."""
    remainder: list[bytes] = []
    with opener() as stream:
        while data := stream.read(block_bytes):
            if boundary := max(data.rfind(b"\n"), data.rfind(b"\r")) + 1:
                yield b"".join([*remainder, memoryview(data)[:boundary]])
                remainder = []
            remainder.append(data[boundary:])
    if any(remainder):
        yield b"".join([*remainder, b"\n"])


def _prefetch_blocks(blocks: Iterator[_LineBlock]) -> Iterator[_LineBlock]:
    """Decompress the next block in a background thread while the current one is processed."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(next, blocks, None)
        while block := future.result():
            future = pool.submit(next, blocks, None)
            yield block
