"""Strict validation and splitting of raw CSV records.

Spark's CSV parser accepts unclosed quotes, padded numbers and blank lines. These expressions check that records are
well formed, using possessive quantifiers to keep matching time linear in the record length.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridreach.functions.text import text_array
from gridreach.functions.values import PLAIN_DECIMAL, matches
from gridreach.schemas import ColumnTypes, to_ddl

QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:[^",][^,]*+|"{QUOTED_TEXT}")?+'
ENDS_INSIDE_QUOTES = rf'(?:{FIELD},)*+"{QUOTED_TEXT}'
# A field with no unclosed quote. Trailing text after the closing quote is allowed.
_CLOSED_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,]*+'


def _bounded_digits_pattern(limit: int) -> str:
    """Build a regex matching digit strings with a value of at most ``limit``, allowing leading zeros."""
    digits = str(limit)
    shorter = f"[0-9]{{1,{len(digits) - 1}}}+(?![0-9])"
    same_length = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"(?:{shorter}|0*(?:{shorter}|{'|'.join(same_length)}|{digits}))"


_NUMBER_PATTERNS = {
    "double": PLAIN_DECIMAL,
    "int": f"{_bounded_digits_pattern(2**31 - 1)}|-{_bounded_digits_pattern(2**31)}",
}
# Fast path: nearly all records have no quotes and only short integers, and these patterns match them in half the time.
_COMMON_FIELD_PATTERNS = {
    "double": r"(?:-?\d+(?:\.\d+)?)?+",
    "int": r"(?:-?\d{1,9})?+",
    "string": "[^,]*",
}


def _field_pattern(kind: str) -> str:
    if kind == "string":
        return FIELD
    number_pattern = _NUMBER_PATTERNS[kind]
    return f'(?:{number_pattern}|"(?:{number_pattern})?")?+'


def fits_layout(record: Column, layout: ColumnTypes) -> Column:
    """Check that a record has no unclosed quotes and exactly one empty or correctly typed field per column."""
    matches_fast_path = ~record.contains('"') & matches(
        record, ",".join(_COMMON_FIELD_PATTERNS[kind] for kind in layout.values())
    )
    return matches_fast_path | matches(
        record, ",".join(map(_field_pattern, layout.values()))
    )


def fits_layout_in_bulk(record: Column, layout: ColumnTypes) -> Column:
    """Run the :func:`fits_layout` check in Arrow, which is three times as fast for validating whole large files.

    Arrow's regex engine never backtracks, so the possessive quantifiers and lookaheads used to prevent it are removed.
    """
    pattern = re.sub(
        r"(?<=[*+?}])\+|\(\?!.*?\)", "", ",".join(map(_field_pattern, layout.values()))
    )

    @F.arrow_udf("boolean")
    def matches_schema(records: pa.Array) -> pa.Array:
        return pc.match_substring_regex(records, f"^{pattern}$")

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to its result.
    return matches_schema.asNondeterministic()(record)


def parse_record(record: Column, layout: ColumnTypes) -> Column:
    """Parse a record that matches ``layout`` into a typed struct. Empty fields, quoted or not, become null."""
    return F.from_csv(record, to_ddl(layout), {"escape": '"'})


def extract_leading_number(record: Column, index: int) -> Column:
    """Extract the numeric field at zero-based ``index`` without a full parse. All earlier fields must be numeric."""
    field = F.substring_index(F.substring_index(record, ",", index + 1), ",", -1)
    return F.btrim(field, F.lit('"')).try_cast("double")


def may_start_between(record: Column, low: float, high: float) -> Column:
    """Prefilter by string comparison, rejecting most records whose first field is not a number in ``[low, high]``.

    Numeric and lexicographic order agree for two-digit numbers. Records starting with a quote, sign or zero pass.
    """
    if not 10 <= low <= high < 99:
        return F.lit(True)
    return (record < "1") | ((record >= str(int(low))) & (record < str(int(high) + 1)))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into any number of unquoted fields; null if a quoted field is not properly closed."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD}),")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        matches(record, f"{FIELD}(?:,{FIELD})*+"), F.transform(raw_fields, _unquote)
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and any text after them; null if a quoted field is unclosed."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CLOSED_FIELD}),")
    )
    return F.when(matches(record, f"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+"), fields)


def first_invalid_column(raw_fields: Column, layout: ColumnTypes) -> Column:
    """Return the name of the first column whose raw field is neither empty nor valid for its type; null if none."""

    def is_invalid_field(field: Column, kind: Column) -> Column:
        is_invalid = F.lit(False)
        for type_name in sorted(set(layout.values())):
            is_invalid |= (kind == type_name) & ~matches(
                field, _field_pattern(type_name)
            )
        return is_invalid

    position = F.array_position(
        F.zip_with(raw_fields, text_array(layout.values()), is_invalid_field), True
    )
    return F.get(text_array(layout), position.cast("int") - 1)
