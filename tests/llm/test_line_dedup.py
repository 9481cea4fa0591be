"""Tests for line deduplication against hand-computed cases and a brute-force reference."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridreach.llm import line_dedup
from gridreach.llm.line_dedup import patience_matches, remove_repeated_lines
from tests.llm.corpus import (
    documents,
    prose,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support import assert_same_rows


def spelled(outline: str) -> str:
    """Expand each letter to a 24-character line, each digit to a 1-character line and each space to a blank line."""
    return "\n".join(char * 24 if char.isalpha() else char for char in outline)


def find_realigned_positions(
    earlier: list[str], lines: list[str], unmatched: list[int]
) -> Iterator[int]:
    """Rerun the diff on unmatched positions and yield those aligned in the same pass as an adjacent line."""
    while unmatched:
        later = [lines[pos] for pos in unmatched]
        distinct = list(dict.fromkeys(later))
        realigned = {
            unmatched[later.index(distinct[p])]
            for _, p in patience_matches(sorted(distinct, key=earlier.index), distinct)
        }
        yield from (pos for pos in realigned if realigned & {pos - 1, pos + 1})
        unmatched = [pos for pos in unmatched if pos not in realigned]


def brute_force_line_dedup(texts: list[list[str]]) -> Iterator[str]:
    """Yield each text after deduplicating it by alignment with every earlier text in full."""
    doc_frequency = Counter(line for lines in texts for line in set(lines))

    def is_removable(block: list[str]) -> bool:
        return sum(map(len, block)) >= 20 or any(
            doc_frequency[line] >= 10 for line in block
        )

    for doc_id, lines in enumerate(texts):
        duplicate_positions = set()
        for earlier in texts[:doc_id]:
            shared = [pos for pos, line in enumerate(lines) if line in earlier]
            matches = patience_matches(
                [line for line in earlier if line in lines], [lines[p] for p in shared]
            )
            moved = [
                pos
                for pos, pair in enumerate(pairwise(lines))
                if pair in pairwise(earlier)
            ]
            aligned = {shared[pos] for _, pos in matches}
            duplicate_positions.update(
                aligned,
                find_realigned_positions(
                    earlier, lines, [p for p in shared if p not in aligned]
                ),
            )
            duplicate_positions.update(
                moved,
                (pos + 1 for pos in moved),
                (p for p in shared if is_removable([lines[p]])),
            )
        runs = [
            (is_duplicate, [lines[p] for p in run])
            for is_duplicate, run in groupby(
                range(len(lines)), duplicate_positions.__contains__
            )
        ]
        yield "\n".join(
            line
            for is_duplicate, run in runs
            if not (is_duplicate and (run == lines or is_removable(run)))
            for line in run
        )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 8)), st.lists(st.integers(0, 8)))
def test_alignment_matches_equal_lines_in_order(earlier, later):
    matches = sorted(patience_matches(earlier, later))
    assert all(earlier[i] == later[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:]))


def test_alignment_anchors_on_unique_lines_over_frequent_lines():
    assert sorted(patience_matches([0, 0, 0, 1, 2, 7], [1, 2, 0, 0, 0, 8])) == [
        (3, 0),
        (4, 1),
    ]
    assert sorted(patience_matches([7, 1, 0, 0, 2, 7], [8, 1, 0, 0, 2, 8])) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_hand_computed_cases(spark):
    cases = [
        (
            "ab1cdefgaa",
            "ab1cdefgaa",
        ),  # The first document is unchanged, including its internal duplicates
        ("hb 1ci", "hi"),  # A block is removed along with its blank and short lines
        ("j1k", "j1k"),  # An isolated short line is treated as a coincidental match
        ("cdelbm", "lm"),  # A long line is removed even if it is out of order
        ("defgnab1co", "no"),  # A long block is removed even if it has moved
        ("phqjr", "pqr"),  # Matches several earlier documents
        (" ab1cdefgaa ", ""),  # Duplicate document
    ]
    deduped_df = remove_repeated_lines(
        documents(
            spark, [(doc_id, spelled(case[0])) for doc_id, case in enumerate(cases)]
        )
    )
    assert_same_rows(
        deduped_df,
        [
            (doc_id, spelled(after), len(before) - len(after))
            for doc_id, (before, after) in enumerate(cases)
        ],
    )


@pytest.mark.parametrize("rare_documents", [3, 1000])
def test_keeps_long_lines_only_in_first_document_regardless_of_frequency(
    spark, rare_documents
):
    rng = Random(1)
    pool = [prose(rng, 15) for _ in range(300)]
    texts = [
        rng.choices(pool, k=rng.randrange(1, 9)) + pool[:1] * (doc_id % 3 == 0)
        for doc_id in range(120)
    ]
    texts += [texts[7]] * 60
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        expected.append((doc_id, "\n".join(line for line in lines if line not in seen)))
        seen.update(lines)
    docs_df = documents(spark, enumerate(map("\n".join, texts))).repartition(4)
    assert_same_rows(
        remove_repeated_lines(docs_df, rare_documents).drop("lines_removed"), expected
    )


@pytest.mark.parametrize("rare_documents", [3, 1000])
def test_removes_repeated_and_reordered_medium_length_lines_regardless_of_frequency(
    spark, rare_documents
):
    pool = ["x" * length for length in range(20, 50)]
    texts = [pool] + [
        [pool[doc_id], f"own {doc_id}", pool[0], f"more {doc_id}", pool[doc_id]]
        for doc_id in range(1, 30)
    ]
    expected = [(0, "\n".join(pool), 0)] + [
        (doc_id, f"own {doc_id}\nmore {doc_id}", 3) for doc_id in range(1, 30)
    ]
    docs_df = documents(spark, enumerate(map("\n".join, texts)))
    assert_same_rows(remove_repeated_lines(docs_df, rare_documents), expected)


def test_short_line_removal_is_independent_of_rarity_threshold(spark):
    docs_df = documents(
        spark, enumerate(map(spelled, ["a1", "a1b", "1ca1", "1da", "1e1a1f1"]))
    )
    assert_same_rows(
        remove_repeated_lines(docs_df, 3),
        remove_repeated_lines(docs_df, 1000).collect(),
    )


def test_removes_short_boilerplate_and_duplicates_but_keeps_coincidental_matches(spark):
    cases = [
        ("Read on.\nYes.", "Read on.\nYes."),
        ("Hello.", "Hello."),
        ("Hello.", ""),
        ("Yes.\nNo.", "Yes.\nNo."),
    ]
    cases += [(f"Read on.\nown {i}\nRead on.", f"own {i}") for i in range(9)]
    deduped_df = remove_repeated_lines(
        documents(spark, enumerate(before for before, _ in cases))
    )
    assert_same_rows(
        deduped_df.drop("lines_removed"), enumerate(after for _, after in cases)
    )


def test_removes_duplicate_block_regardless_of_where_its_lines_first_appear(spark):
    texts, expected = [], []
    for length in (8, 24):
        x, y, z = (letter * length for letter in "xyz")
        texts += [[x, y, z], [z, y, x], [z, y, x], [f"own {length}", z, "", y, x]]
        expected += [(len(texts) - 2, ""), (len(texts) - 1, f"own {length}")]
    deduped_df = remove_repeated_lines(
        documents(spark, enumerate(map("\n".join, texts)))
    )
    assert_same_rows(
        deduped_df.filter("doc_id % 4 >= 2").drop("lines_removed"), expected
    )


def test_aligns_documents_that_share_a_long_rare_line(spark):
    cases = [
        ("1x", "1x"),
        ("ab1c", "ab1c"),
        (
            "d1ea1fc",
            "d1ef",
        ),  # Paired with the second document only via a and c; the short line aligns between them
    ]
    deduped_df = remove_repeated_lines(
        documents(
            spark, [(doc_id, spelled(case[0])) for doc_id, case in enumerate(cases)]
        )
    )
    assert_same_rows(
        deduped_df,
        [
            (doc_id, spelled(after), len(before) - len(after))
            for doc_id, (before, after) in enumerate(cases)
        ],
    )


def test_pairs_document_with_every_earlier_document_sharing_a_rare_line(spark):
    cases = [
        ("1x", "1x"),
        ("cya", "cya"),
        ("ab1c", "b"),
        (
            "d1ea1fc",
            "d1ef",
        ),  # Quotes the third document, although all their shared lines first appear elsewhere
    ]
    deduped_df = remove_repeated_lines(
        documents(
            spark, [(doc_id, spelled(case[0])) for doc_id, case in enumerate(cases)]
        )
    )
    assert_same_rows(
        deduped_df,
        [
            (doc_id, spelled(after), len(before) - len(after))
            for doc_id, (before, after) in enumerate(cases)
        ],
    )


@pytest.mark.parametrize("rare_documents", [3, 1000])
def test_matches_brute_force_all_pairs_alignment(spark, rare_documents):
    rng, texts = Random(1), []
    boilerplate = ["Home", "Share", "All rights are reserved."]
    for topic in range(30):
        pool = [f"{topic}.{line}" for line in range(5)] + [
            f"long line {line} of topic {topic}" for line in range(3)
        ]
        for _ in range(rng.randrange(2, 20)):
            texts.append(
                rng.choices(
                    [*pool, *boilerplate, *[f"own {len(texts)}"] * 4],
                    k=rng.randrange(1, 14),
                )
            )
    rng.shuffle(texts)
    deduped_df = remove_repeated_lines(
        documents(spark, enumerate(map("\n".join, texts))), rare_documents
    )
    assert_same_rows(
        deduped_df.drop("lines_removed"), enumerate(brute_force_line_dedup(texts))
    )


@pytest.mark.parametrize("boilerplate", [[], [1, 2, 3]])
def test_removes_only_lines_aligned_by_diff(monkeypatch, boilerplate):
    def get_deletion_mask() -> list[bool]:
        document = line_dedup._Document([3, 9, 1, 2, 3], [24] * 5, 20)
        document.align([1, 2, 3], boilerplate)
        return document.deleted_lines()

    assert get_deletion_mask() == [True, False, True, True, True]
    monkeypatch.setattr(line_dedup, "patience_matches", lambda earlier, later: [])
    assert get_deletion_mask() == [False] * 5


def test_frequent_passage_is_aligned_with_full_source_document(spark):
    source_hashes = [1, 50, 2, 1]
    rows = [(0, 0, source_hashes)] + [
        (doc_id, 0, [1, 100 + doc_id, 2]) for doc_id in range(1, 15)
    ]
    line_hashes_df = spark.createDataFrame(
        rows, "doc_id long, digest long, hashes array<long>"
    )
    partners_df = line_dedup._join_partner_lines(
        line_hashes_df,
        line_dedup._find_candidate_pairs(
            line_dedup._build_shared_line_index(line_hashes_df), 10
        ),
        1000,
    )
    assert sorted(map(tuple, partners_df.select("doc_id", "hashes").collect())) == [
        (doc_id, source_hashes) for doc_id in range(1, 15)
    ]


def test_removes_reversed_and_frequently_quoted_blocks_of_very_long_source(spark):
    source = [
        line
        for i in range(15_000)
        for line in (f"entry {i}", "the rule between two entries")
    ]
    cases = [(source, source), (["new", *reversed(source)], ["new"])]
    cases += [([source[8], f"own {i}", *source[:2]], [f"own {i}"]) for i in range(12)]
    deduped_df = remove_repeated_lines(
        documents(spark, enumerate("\n".join(before) for before, _ in cases))
    )
    assert_same_rows(
        deduped_df.drop("lines_removed"),
        enumerate("\n".join(after) for _, after in cases),
    )


def test_edge_case_rows(spark):
    line = "a line long enough to count"
    numbered_lines = [f"this is line number {i}" for i in range(30_000)]
    cases = [
        (None, line, line),
        (0, None, None),
        (1, "", ""),
        (2, "\n \n", "\n \n"),
        *[(3, line, line)] * 2,
    ]
    cases += [
        (3, f"{line}\nsame id", f"{line}\nsame id"),
        *[(4, f"own\r\n  {line}\r\nend", "own\r\nend")] * 2,
    ]
    cases += [
        (5, "\n".join(numbered_lines), "\n".join(numbered_lines)),
        (6, "\n".join(["new", *numbered_lines[1:]]), "new"),
    ]
    docs_df = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    deduped_rows = check_and_drop_clashing_columns(remove_repeated_lines(docs_df))
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduped_rows],
        [case[::2] for case in cases],
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
