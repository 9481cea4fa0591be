"""Validate, filter and infer types for CSV records of any schema, using Arrow arrays inside a task.

Type inference must inspect every field, but parsing every record is slow. Instead, a single regex match checks whether
a record has the header's field count and fits the types inferred so far. Only the few that may widen a type are parsed.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridreach.functions.csv_text import FIELD
from gridreach.operators.combine import INFERRED_TYPES
from gridreach.regions import Box

TextArray = pa.Array | pa.ChunkedArray

_INSPECTION_BATCH_SIZE = 32
_WELL_FORMED_RECORD = re.compile(f"{FIELD}(?:,{FIELD})*+")
_FIELD_AND_COMMA = re.compile(f"({FIELD}),")

# Arrow regexes do not support possessive quantifiers. Integers too long for these patterns are checked individually.
_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
_ANY_FIELD = r'(?:[^",][^,]*|"(?:[^"]|"")*")?'
_FIELD_PATTERNS_BY_TYPE = {
    "empty": '(?:"")?',
    "bigint": '(?:-?[0-9]{1,18}|"(?:-?[0-9]{1,18})?")?',
    "double": f'(?:{_DECIMAL}|"(?:{_DECIMAL})?")?',
    "string": _ANY_FIELD,
}


class RecordValidator:
    """Track the narrowest ``types`` that fit all records seen so far, and count malformed records in ``skipped``."""

    def __init__(self, header: list[str]) -> None:
        self.header = header
        self.types = ["empty"] * len(header)
        self.skipped = 0

    def inside(self, records: TextArray, bbox: Box) -> np.ndarray:
        """Return a mask of the valid records inside ``bbox``.

        A record must be well formed, match the header's field count and have plain decimal coordinates.
        """
        mask = self._complete(records) & self._between(
            records, "latitude", bbox.south, bbox.north
        )
        if bbox.west is not None:
            mask[mask] = self._between(
                records.filter(mask), "longitude", bbox.west, bbox.east
            )
        return mask

    def repeat_header(self, records: TextArray) -> np.ndarray:
        """Return a mask of the records that repeat the header, quoted or unquoted."""

        def build_name_pattern(name: str) -> str:
            quoted_name = '"' + name.replace('"', '""') + '"'
            variants = (
                [quoted_name, name]
                if unquoted_fields(name) == [name]
                else [quoted_name]
            )
            return (
                "(?:"
                + "|".join(
                    "".join(f"\\x{{{ord(char):x}}}" for char in variant)
                    for variant in variants
                )
                + ")"
            )

        return _match_records(records, list(map(build_name_pattern, self.header)))

    def _complete(self, records: TextArray) -> np.ndarray:
        is_valid = self._usual(records)
        mismatched = records.filter(~is_valid)
        is_valid[~is_valid] = is_well_formed = _match_records(
            mismatched, [_ANY_FIELD] * len(self.header)
        )
        self.skipped += int(np.count_nonzero(~is_valid))
        mismatched = mismatched.filter(is_well_formed)
        while len(mismatched):
            previous_types = self.types
            parsed_batch = map(
                unquoted_fields, mismatched[:_INSPECTION_BATCH_SIZE].to_pylist()
            )
            columns = zip(previous_types, *parsed_batch, strict=True)
            self.types = [
                max(
                    data_type,
                    *map(_infer_field_type, set(fields)),
                    key=INFERRED_TYPES.index,
                )
                for data_type, *fields in columns
            ]
            mismatched = mismatched[_INSPECTION_BATCH_SIZE:]
            if self.types != previous_types:
                mismatched = mismatched.filter(~self._usual(mismatched))
        return is_valid

    def _usual(self, records: TextArray) -> np.ndarray:
        return _match_records(
            records, [_FIELD_PATTERNS_BY_TYPE[data_type] for data_type in self.types]
        )

    def _between(
        self, records: TextArray, column_name: str, lower: float, upper: float
    ) -> np.ndarray:
        pattern = (
            "^"
            + f"{_ANY_FIELD}," * self.header.index(column_name)
            + rf'"?(?P<number>{_DECIMAL})"?(?:[,\r\n]|$)'
        )
        values = np.asarray(
            pc.struct_field(pc.extract_regex(records, pattern), "number").cast(
                pa.float64()
            )
        )
        return (values >= lower) & (values <= upper)


def unquoted_fields(record: str) -> list[str] | None:
    """Parse a record into unquoted fields, ignoring any line terminator. Return ``None`` if it is malformed."""
    if not _WELL_FORMED_RECORD.fullmatch(record := record.rstrip("\r\n")):
        return None
    fields = _FIELD_AND_COMMA.findall(record + ",")
    return [
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in fields
    ]


def _match_records(records: TextArray, field_patterns: list[str]) -> np.ndarray:
    return np.array(
        pc.match_substring_regex(records, rf"^{','.join(field_patterns)}[\r\n]?$"), bool
    )


def _infer_field_type(field: str) -> str:
    if not re.fullmatch(_DECIMAL, field):
        return "string" if field else "empty"
    integer_match = re.fullmatch("(-?)0*([0-9]{1,19})", field)
    return (
        "bigint"
        if integer_match
        and -(2**63) <= int(integer_match[1] + integer_match[2]) < 2**63
        else "double"
    )
