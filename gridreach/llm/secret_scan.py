"""Detect credentials in text using three fixed regex patterns and sliding-window Shannon entropy."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.llm.frames import sanitised_text

PATTERN_KINDS = ("assign", "access", "hex")
_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX_RUN = re.compile("[0-9a-f]{16,}")

# Known high-entropy false positives. A pattern must match the entire candidate.
ALLOW_LIST = (
    r"[0-9/_+-]+",  # numbers, dates and telephone numbers
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]*+[/_+-]++[0-9]*+)++[0-9]{0,4}",  # words, identifiers and paths
    r"(?:[A-Z]?[a-z]{2,}+(?:[A-Z][a-z]?+(?![a-z]))?+)++",  # identifiers with a short part after a word, as in sortBy
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # integrity hashes
    r"(?i).*(?:example|placeholder|changeme|0123456789|abcdefghij).*",  # placeholders and sequential characters
)

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A finding, located by zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class CharacterClass:
    """A regex character class (without the brackets) and the entropy threshold for flagging a match as a secret."""

    kind: str
    characters: str
    min_bits: float
    window: int = 24
    shortest: int = 16

    def threshold(self, length: int) -> float:
        """Return the entropy threshold in bits, scaled for short windows in proportion to their maximum entropy."""
        return (
            self.min_bits
            if length >= self.window
            else self.min_bits * math.log(length, self.window)
        )


# Each threshold is about three standard deviations below the entropy of a random window. Smaller alphabets come first.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", 3.5),
    CharacterClass("entropy_base64", r"A-Za-z0-9+/_\-", 3.85),
)


def find_secrets(
    docs_df: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column of the findings in ``text`` (``kind``, ``start``, ``end``), ordered by start then kind.

    The pattern-based kinds are ``assign`` (a password, secret, token or key assigned a value of 12 or more characters,
    spanning the name and value), ``access`` (a cloud access key id) and ``hex`` (16 or more lower-case hex digits).
    These are never suppressed. Each character class adds a kind for high-entropy spans, whose candidates are
    contiguous runs of the classes' characters that match no ``allow_list`` pattern. A high-entropy span contained in
    another finding is dropped as redundant. A run shorter than its class's ``window`` is scored as a single window,
    down to a minimum length of ``shortest``, below which entropy cannot distinguish a key from a word.

    Each row is scanned independently and in full, without a shuffle, so duplicate rows get identical results. Null
    and empty texts have no findings.
    """
    scanner = SecretScanner(classes, allow_list)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.spans(text.as_py()) for text in texts], _SPANS)

    return docs_df.withColumn("secrets", scan(sanitised_text()))


class SecretScanner:
    """The compiled detection rules used by :func:`find_secrets`."""

    def __init__(
        self, classes: Sequence[CharacterClass], allow_list: Sequence[str]
    ) -> None:
        min_lengths = [min(rule.shortest, rule.window) for rule in classes]
        self._classes = [
            (rule, re.compile(f"[{rule.characters}]{{{n},}}"))
            for rule, n in zip(classes, min_lengths)
        ]
        self._allowed = [re.compile(pattern) for pattern in allow_list]
        alphabet = "".join(rule.characters for rule in classes)
        min_length = min(min_lengths)
        self._candidate = re.compile(f"(?<![{alphabet}])[{alphabet}]{{{min_length},}}")

    def spans(self, text: str) -> list[Span]:
        """Return the findings in a text, ordered by start offset."""
        spans = [
            Span("assign", *m.span())
            for m in _ASSIGNMENT.finditer(text)
            if len(m[1]) >= _MIN_ASSIGNED_LENGTH
        ]
        spans += [Span("access", *match.span()) for match in _ACCESS_KEY.finditer(text)]
        spans += [Span("hex", *match.span()) for match in _HEX_RUN.finditer(text)]
        spans += self._random_stretches(text)
        redundant_spans, max_end = set(), 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.end <= max_end and span.kind not in PATTERN_KINDS:
                redundant_spans.add(span)
            max_end = max(max_end, span.end)
        return sorted(
            (span for span in spans if span not in redundant_spans),
            key=lambda span: span.start,
        )

    def _random_stretches(self, text: str) -> Iterator[Span]:
        for candidate in self._candidate.finditer(text):
            if not any(pattern.fullmatch(candidate[0]) for pattern in self._allowed):
                for rule, run_pattern in self._classes:
                    for match in run_pattern.finditer(text, *candidate.span()):
                        yield from _find_high_entropy_spans(match, rule)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the entropy in bits of each sliding window. Each step updates two counts, regardless of window size."""
    # Use fixed-point terms so that rounding error does not accumulate as the window slides.
    unit = 2**-40
    terms = [
        round(-count / window * math.log2(count / window) / unit) if count else 0
        for count in range(window + 1)
    ]
    counts = Counter(text[:window])
    entropy = sum(terms[count] for count in counts.values())
    yield entropy * unit
    for outgoing, incoming in zip(text, text[window:], strict=False):
        for char, delta in ((outgoing, -1), (incoming, 1)):
            entropy += terms[counts[char] + delta] - terms[counts[char]]
            counts[char] += delta
        yield entropy * unit


def _find_high_entropy_spans(match: re.Match, rule: CharacterClass) -> Iterator[Span]:
    """Merge overlapping or adjacent high-entropy windows within a match into spans."""
    start = end = -1
    window = min(rule.window, len(match[0]))
    min_bits = rule.threshold(window)
    for offset, entropy in enumerate(window_entropies(match[0], window), match.start()):
        if entropy >= min_bits:
            if offset > end >= 0:
                yield Span(rule.kind, start, end)
            start = offset if offset > end else start
            end = offset + window
    if end >= 0:
        yield Span(rule.kind, start, end)
