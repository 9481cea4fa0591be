"""Tests for SetSketch and near-duplicate detection against exact set computations."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridreach.llm.batches import splitmix64
from gridreach.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from gridreach.llm.set_sketch import SetSketch, estimate_jaccard, shingle_sets
from tests.llm.corpus import (
    documents,
    reference_connected_components,
    prose,
    with_clashing_columns,
    check_and_drop_clashing_columns,
    words,
)
from tests.support import assert_same_rows


def exact_shingles(text: str, width: int) -> set[tuple]:
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def build_sketches(*ranges: range) -> np.ndarray:
    elements = splitmix64(np.concatenate(ranges).astype(np.uint64))
    return SetSketch().registers(
        elements, np.array([len(members) for members in ranges])
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("aAbéÉ \t\n\x0b\x1c\xa0"), min_size=1), st.sampled_from([1, 2, 5])
)
def test_shingle_sets_have_exact_sizes_and_overlaps(texts, width):
    shingles, sizes = shingle_sets(pa.array(texts), width)
    expected = [exact_shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected)) and len(set(shingles)) == len(
        set().union(*expected)
    )


def test_union_sketch_is_elementwise_max_of_registers():
    small, large, union = build_sketches(range(3), range(2, 5000), range(5000))
    assert np.array_equal(np.maximum(small, large), union) and np.array_equal(
        small, build_sketches(range(3))[0]
    )


@pytest.mark.parametrize(
    ("size", "other_size", "shared"),
    [(900, 900, 800), (1000, 300, 300), (8, 8, 4), (50, 70, 0)],
)
def test_jaccard_estimate_is_unbiased(size, other_size, shared):
    starts = range(0, 10**6, 10**4)
    left_sketches = build_sketches(*(range(start, start + size) for start in starts))
    right_sketches = build_sketches(
        *(
            range(start + size - shared, start + size - shared + other_size)
            for start in starts
        )
    )
    estimates = estimate_jaccard(
        left_sketches, right_sketches, np.full(100, size), np.full(100, other_size)
    )
    assert estimates.mean() == pytest.approx(
        shared / (size + other_size - shared), abs=0.01
    )
    assert estimates.std() < 0.04


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force_near_threshold(spark, width):
    rng = Random(width)

    def replace_random_words(original, num_edits):
        replacements = dict(
            zip(rng.sample(range(len(original)), num_edits), words(rng, num_edits))
        )
        return [replacements.get(pos, word) for pos, word in enumerate(original)]

    texts = [words(rng, 30 * width) for _ in range(40)]
    texts += [replace_random_words(texts[0], rng.randrange(7)) for _ in range(80)] + [
        replace_random_words(text, 3) for text in texts[1:20]
    ]
    for _ in range(25):
        texts.append(replace_random_words(texts[-1], rng.choice([2, 3, 3, 4])))
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]

    shingles = [exact_shingles(text, width) for text in texts]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    component_ids = reference_connected_components(range(len(shingles)), edges)
    result_df = near_duplicate_classes(
        documents(spark, enumerate(texts)), width, block_documents=24
    )
    assert_same_rows(
        result_df,
        [
            (
                doc_id,
                len(shingles[doc_id]),
                component_ids[doc_id],
                component_ids[doc_id] == doc_id,
            )
            for doc_id in component_ids
        ],
    )


def test_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_001)))
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "One", 1, 4),
        (5, " oNE ", 1, 4),
        (6, "É", 1, 6),
    ]
    cases += [
        (7, "é", 1, 7),
        (8, "a b c d e f", 5, 8),
        (9, "a b c d e", 4, 8),
        (10, "c d e f", 3, 10),
    ]
    cases += [(11, long_text, 200_000, 11), (12, f"new {long_text}", 200_001, 11)]
    docs_df = documents(
        spark, [case[:2] for case in cases + cases[:6]] + [(None, "One")]
    )
    result_df = near_duplicate_classes(with_clashing_columns(docs_df), shingle_words=2)
    assert_same_rows(
        result_df,
        [
            (doc_id, size, component_id, doc_id == component_id)
            for doc_id, _, size, component_id in cases
        ],
    )


def test_keeps_first_document_per_cluster_with_all_columns(spark):
    text = prose(Random(1), 100)
    docs_df = documents(
        spark,
        [(3, text), (2, f"{text} more"), (5, text), (5, text), (None, text), (4, None)],
    )
    deduped_rows = check_and_drop_clashing_columns(
        drop_near_duplicates(with_clashing_columns(docs_df))
    )
    assert_same_rows([(row["doc_id"],) for row in deduped_rows], [(None,), (2,), (4,)])


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
