"""Tests for secret scanning. All credentials here are fake and grant no access."""

import math
import string
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridreach.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    SecretScanner,
    find_secrets,
    window_entropies,
)
from tests.llm.corpus import (
    documents,
    prose,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support import assert_same_rows

SCANNER = SecretScanner(CHARACTER_CLASSES, ALLOW_LIST)
RANDOM_KEY = "q7Zr2XvB9mKd4TnW8cYh3LpG6sFj1AeU"


def scan_for_secrets(
    text: str, scanner: SecretScanner = SCANNER
) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in scanner.spans(text)]


@settings(database=None, deadline=None)
@given(st.text("abcdef01", min_size=8, max_size=60))
def test_incremental_entropy_matches_per_window_recomputation(text):
    window_counts = [
        Counter(text[start : start + 8]).values() for start in range(len(text) - 7)
    ]
    expected = [
        -sum(count / 8 * math.log2(count / 8) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, 8)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 API_Key\' :  "twelve.chars"', [("assign", "API_Key' :  \"twelve.chars")]),
        ("passwd=eleven.char token\t=long-enough-value ſecret=long-enough-value", []),
        ("token=secret: long-enough-value", []),
        ("xAKIA00000000000000 AKIA0000000000000", [("access", "AKIA00000000000000")]),
        ("AKIA" + "1" * 16, [("access", "AKIA" + "1" * 16), ("hex", "1" * 16)]),
        ("g" + "ab" * 8 + " " + "c" * 15, [("hex", "ab" * 8)]),
        (f"bearer {RANDOM_KEY}.", [("entropy_base64", RANDOM_KEY)]),
        (f"secret={RANDOM_KEY}", [("assign", f"secret={RANDOM_KEY}")]),
        (
            "9F3A71C0E85B24D6A1F7093CBE52",
            [("entropy_hex", "9F3A71C0E85B24D6A1F7093CBE52")],
        ),
        ("MZ2XW6YTB7OI3QK5LNP4RHGV", [("entropy_base32", "MZ2XW6YTB7OI3QK5LNP4RHGV")]),
    ],
)
def test_detects_expected_secrets(text, expected):
    assert scan_for_secrets(text) == expected


def test_detects_nearly_all_random_keys_without_flagging_prose():
    rng = Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(500)
    ]
    assert sum(bool(scan_for_secrets(key)) for key in keys) >= 495
    assert scan_for_secrets(prose(rng, 5000)) == []


@pytest.mark.parametrize("length", range(16, 24))
def test_scores_entire_key_when_shorter_than_window(length):
    keys = {
        "hex": "9F3A71C0E85B24D6A1F7093C",
        "base32": "MZ2XW6YTB7OI3QK5LNP4RHGV",
        "base64": RANDOM_KEY,
    }
    for alphabet, key in keys.items():
        assert scan_for_secrets(f"use {key[:length]} here") == [
            (f"entropy_{alphabet}", key[:length])
        ]
    assert (
        scan_for_secrets(
            f"{('x1Y2' * 6)[:length]} {'QuickBrownFoxesJumpingly'[:length]}"
        )
        == []
    )


def test_sliding_window_detects_keys_in_low_entropy_string():
    matches = [
        match
        for _, match in scan_for_secrets(
            ("A" * 300).join(["", RANDOM_KEY, RANDOM_KEY, ""])
        )
    ]
    assert len(matches) == 2 and all(
        RANDOM_KEY in match and len(match) < 50 for match in matches
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "QuickBrownFoxJumpsOverLazyDog",
        "usr/lib/python3/dist-packages/numpy",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert scan_for_secrets(
        harmless, SecretScanner(CHARACTER_CLASSES, [])
    ) and not scan_for_secrets(harmless)


def test_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "x" * 10**6 + " " + RANDOM_KEY),
        *[(3, RANDOM_KEY)] * 2,
    ]
    scanned_rows = check_and_drop_clashing_columns(
        find_secrets(with_clashing_columns(documents(spark, rows)))
    )
    start_offsets = [
        (row["doc_id"], [span["start"] for span in row["secrets"]])
        for row in scanned_rows
    ]
    assert_same_rows(
        start_offsets, [(None, []), (1, []), (2, [10**6 + 1]), (3, [0]), (3, [0])]
    )
    assert find_secrets(documents(spark, [])).collect() == []
