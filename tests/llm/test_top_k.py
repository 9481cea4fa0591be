"""Tests for top-k search against a brute-force sort of all inner products."""

import math

import numpy as np
import pytest

from gridreach.llm.top_k import (
    top_k_by_sorted_access,
    quantise_embeddings,
    top_inner_products,
)
from tests.llm.corpus import EMBEDDINGS_SCHEMA, with_clashing_columns
from tests.support import assert_same_rows, create_dataframe

INTEGER_EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    "spread", [1, 40, 10**9], ids=["mostly ties", "ordinary", "beyond doubles"]
)
def test_blocked_and_sharded_search_matches_brute_force(spark, spread):
    vectors = dict(
        enumerate(
            np.random.default_rng(1).integers(-spread, spread + 1, (300, 6)).tolist(),
            -20,
        )
    )
    embeddings_df = create_dataframe(spark, INTEGER_EMBEDDINGS_SCHEMA, vectors.items())
    result_df = top_inner_products(
        embeddings_df.filter("vec_id % 10 = 0"),
        embeddings_df,
        7,
        exclude_own_id=True,
        block_queries=8,
        shard_candidates=64,
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, range(-20, 280, 10), 7))


def test_sorted_access_stops_early_when_no_other_candidate_can_qualify():
    candidates = np.random.default_rng(2).integers(0, 10, (1600, 4)).astype(float)
    candidates[[5, 700, 1500]] += 100
    top_indices, depths = top_k_by_sorted_access(
        np.array([[1.0, 2, 3, 4]]), candidates, 3
    )
    assert (top_indices.tolist(), depths.tolist()) == ([[5, 700, 1500]], [100])


def test_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
    ]
    embeddings_df = quantise_embeddings(
        with_clashing_columns(
            create_dataframe(spark, EMBEDDINGS_SCHEMA, valid_rows + invalid_rows)
        ),
        64,
    )
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in valid_rows
    }
    assert_same_rows(
        top_inner_products(embeddings_df, embeddings_df, 20, exclude_own_id=True),
        brute_force_top_k(vectors, vectors, 20),
    )


def test_clamps_overflowing_scores_to_long_range(spark):
    embeddings_df = create_dataframe(
        spark, INTEGER_EMBEDDINGS_SCHEMA, [(1, [2**62]), (2, [-(2**62)])]
    )
    assert_same_rows(
        top_inner_products(embeddings_df.limit(1), embeddings_df, 2),
        [(1, 1, 1, 2**63 - 1), (1, 2, 2, -(2**63))],
    )


def test_empty_queries_or_candidates(spark):
    non_empty_df = create_dataframe(spark, INTEGER_EMBEDDINGS_SCHEMA, [(1, [1])])
    empty_df = create_dataframe(spark, INTEGER_EMBEDDINGS_SCHEMA, [])
    assert (
        top_inner_products(non_empty_df, empty_df, 3).collect()
        == top_inner_products(empty_df, non_empty_df, 3).collect()
        == []
    )
