"""Test CSV stream record splitting against a simple reference parser. The malformed files are synthetic."""

import csv
import io
import re
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridreach.regions import Box
from gridreach.sources.csv_streams import CsvStream

HEADER = "latitude,longitude,note\n"
CSV_FRAGMENTS = ["\n1,2,", '\n1,2,"', '"', '""', ",", "é", "\n", "\r\n"]


def read(text: str, block_bytes: int = 16) -> tuple[list[tuple[int, str]], CsvStream]:
    stream = CsvStream(partial(io.BytesIO, text.encode()), block_bytes)
    blocks = stream.inside(Box(0, 5, 0, 5))
    return [
        record
        for record_nos, texts in blocks
        for record in zip(record_nos, texts.to_pylist(), strict=True)
    ], stream


def parse_expected_records(body: str) -> list[tuple[str, list[str]]]:
    lines = re.findall(r"[^\r\n]*[\r\n]", body + "\n")
    records = []
    while lines:
        reader = csv.reader(lines, strict=True)
        try:
            fields = next(reader)
        except csv.Error:
            fields = []
        lines_consumed = reader.line_num if len(fields) == 3 else 1
        if text := "".join(lines[:lines_consumed]).rstrip("\r\n"):
            records.append((text, fields))
        lines = lines[lines_consumed:]
    return records


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40), st.integers(1, 60))
def test_records_are_independent_of_block_size(fragments, block_bytes):
    expected = parse_expected_records("".join(fragments))
    actual, stream = read(HEADER + "".join(fragments), block_bytes)
    assert actual == [
        (record_no, text)
        for record_no, (text, fields) in enumerate(expected, 1)
        if fields[:-1] == ["1", "2"]
    ]
    assert (stream.records, stream.sifter.skipped) == (
        len(expected),
        sum(len(fields) != 3 for _, fields in expected),
    )


@pytest.mark.parametrize("between", [1, 500])
def test_distinguishes_unclosed_quote_from_multiline_field_of_any_length(between):
    lines = "1,2,x\n" * between
    assert len(read(f'{HEADER}1,2,"stray\n{lines}1,2,"stray too')[0]) == between
    assert read(f'{HEADER}1,2,"real\n{lines}end"')[0] == [
        (1, f'1,2,"real\n{lines}end"')
    ]


def test_parses_multiline_header_and_infers_types_from_unfiltered_rows():
    header = '\N{BYTE ORDER MARK}\nlatitude,longitude,"a\nb",c,d'
    _, stream = read(f'{header}\n1,2,3,,4\n9,9.5,x,"",9223372036854775807\n1,2,faulty')
    assert stream.sifter.header == ["latitude", "longitude", "a\nb", "c", "d"]
    assert stream.sifter.types == ["bigint", "double", "string", "empty", "bigint"]
