"""Tests for near-duplicate embedding detection, checked against brute-force pairwise comparison."""

import math

import numpy as np

from gridreach.llm.embedding_dedup import (
    CrossPolytopeHash,
    embedding_duplicate_classes,
    hadamard,
)
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_dataframe


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)).tolist() == expected


def test_multiprobe_recall_exceeds_99_percent_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(1500, 64)))

    def compute_collision_rate(lsh, cosine):
        buckets_a = lsh.buckets(vectors)
        buckets_b = lsh.buckets(make_vectors_at_cosine(vectors, cosine, rng))
        return (
            ((buckets_a == buckets_b[:, :, :1]) | (buckets_b == buckets_a[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(CrossPolytopeHash(probes=1), 0.9)
        < 0.9
        < 0.99
        < compute_collision_rate(CrossPolytopeHash(), 0.9)
    )
    assert compute_collision_rate(CrossPolytopeHash(), 0.0) < 0.005


def test_edges_and_components_match_brute_force_on_skewed_data(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(60, 48)))
    near_duplicates = make_vectors_at_cosine(base_vectors[:30], 0.94, rng)
    large_cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[59:], 70, axis=0), 0.99, rng
    )
    below_threshold = make_vectors_at_cosine(base_vectors[30:50], 0.899, rng)
    vectors = np.vstack(
        [
            base_vectors,
            3 * near_duplicates,
            make_vectors_at_cosine(near_duplicates, 0.94, rng),
            below_threshold,
            large_cluster,
            large_cluster[[0] * 9],
        ]
    )
    vectors = rng.permutation(vectors)

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]
    df = create_dataframe(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    assert_same_rows(embedding_duplicate_classes(df, block_vectors=32), expected)


def test_handles_edge_case_rows(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
        [1.0],
    ]
    duplicates = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1.0, 1.0]),
        (22, [1e300, 1e300]),
        (23, [1e-300, 1e-300]),
    ]
    df = with_clashing_columns(
        create_dataframe(
            spark,
            EMBEDDINGS_SCHEMA,
            [*enumerate(singletons), *duplicates, (None, [1.0, 1.0])],
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))] + [
        (vec_id, 3, 20, vec_id == 20) for vec_id in range(20, 24)
    ]
    assert_same_rows(embedding_duplicate_classes(df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_duplicate_classes(
            create_dataframe(spark, EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )
