"""Exact top-k inner-product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Candidates are split into shards and queries into blocks. A task takes one shard and one block, sorts the shard into one
list per component and sign, and scans the lists in descending order for all its queries at once. The scanned values
give lower and upper bounds on each candidate's score. A query stops once no candidate outside its top k has an upper
bound reaching the k-th best lower bound. Only the top k are then scored exactly. Spark merges the per-shard results.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.llm.tiles import map_tiles, tile_bounds, explode_tiles
from gridreach.llm.vectors import as_matrix, finite_vectors
from gridreach.operators.ranking import top_per_group
from gridreach.session import checkpoint

# Scan depths, as fractions of the list length, at which the bounds are checked. Sparse queries and heavy-tailed
# components stop early; dense vectors with many components of similar magnitude need most of every list.
_DEPTHS = (1 / 16, 1 / 2, 15 / 16, 255 / 256, 1)
_QUERIES_PER_BATCH = 128
_TYPICAL_DIMENSIONS = 64
_LONG = np.iinfo(np.int64)


def quantise_embeddings(embeddings_df: DataFrame, scale: float) -> DataFrame:
    """Replace each component x of ``embedding`` with ``floor(scale * x)`` as a long, or null if x is not finite."""
    quantised = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )
    return embeddings_df.withColumn("embedding", quantised)


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    block_queries: int = 2048,
    shard_candidates: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``; other columns are ignored. Ties go to the smaller id,
    and a query with fewer than ``k`` candidates returns them all. Rows with a null id, vector or component are
    dropped, and rows are deduplicated by id. Shorter vectors are zero-padded. Ranks are exact for integers of any
    size; reported scores are clamped to the range of a long.
    """
    input_dfs = [
        finite_vectors(input_df)
        .dropna()
        .select("vec_id", F.col("embedding").cast("array<long>"), F.lit(is_query))
        for input_df, is_query in ((queries_df, True), (candidates_df, False))
    ]
    df = checkpoint(input_dfs[0].union(input_dfs[1]).toDF("node", "embedding", "left"))
    # Weight higher-dimensional vectors more heavily so that blocks and shards hold fewer of them.
    weight = F.greatest(F.max(F.size("embedding")) / _TYPICAL_DIMENSIONS, F.lit(1))
    is_left = F.col("left")
    counts_df = df.select(
        weight * F.count_if(is_left) / block_queries,
        weight * F.count_if(~is_left) / shard_candidates,
    )
    tiled_df = explode_tiles(
        df.withColumn("bucket", F.lit(0)),
        *(F.lit(math.ceil(n) or 1) for n in counts_df.first()),
    )
    hits_df = map_tiles(
        tiled_df,
        partial(_search_tiles, k=k + exclude_own_id),
        "query_id long, vec_id long, score long",
    )
    if exclude_own_id:
        hits_df = hits_df.filter("query_id != vec_id")
    ranked_df = top_per_group(
        hits_df, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def top_k_by_sorted_access(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidate row indices and its scan depth. Ties go to the lower index."""
    num_candidates = len(candidates)
    # Scale scores to leave room for a row-index tiebreaker, which makes every total unique.
    weights = np.maximum(np.hstack([queries, -queries]), 0) * num_candidates
    tiebreaker = np.arange(num_candidates)[::-1].astype(candidates.dtype)
    top_idx = np.empty((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    for depth, min_values, max_values in _read_sorted_lists(
        np.hstack([candidates, -candidates])
    ):
        active_idx = np.flatnonzero(depths == 0)
        for query_idx in np.array_split(
            active_idx, math.ceil(len(active_idx) / _QUERIES_PER_BATCH)
        ):
            lower = weights[query_idx] @ min_values.T
            upper = weights[query_idx] @ max_values.T
            lower += tiebreaker
            upper += tiebreaker
            lower.partition(num_candidates - k, axis=1)
            is_viable = upper >= lower[:, [num_candidates - k]]
            is_done = np.count_nonzero(is_viable, axis=1) == k
            top_idx[query_idx[is_done]] = (
                np.flatnonzero(is_viable[is_done]).reshape(-1, k) % num_candidates
            )
            depths[query_idx[is_done]] = depth
        if depths.all():
            break
    return top_idx, depths


def _read_sorted_lists(
    values: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan each column in descending order, yielding each scan depth with lower and upper bounds on every value."""
    sorted_idx = np.argsort(-values, axis=0)
    sorted_values = np.take_along_axis(values, sorted_idx, axis=0)
    min_values = np.tile(sorted_values[-1], (len(values), 1))
    prev_depth = 0
    for depth in sorted({math.ceil(fraction * len(values)) for fraction in _DEPTHS}):
        np.put_along_axis(
            min_values,
            sorted_idx[prev_depth:depth],
            sorted_values[prev_depth:depth],
            axis=0,
        )
        prev_depth = depth
        yield depth, min_values, np.maximum(min_values, sorted_values[depth - 1])


def _search_tiles(batch: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    for start, query_start, end in zip(*tile_bounds(batch), strict=True):
        if not start < query_start < end:
            continue
        tile = pa.concat_batches(
            [batch[start:query_start].sort_by("node"), batch[query_start:end]]
        )
        candidate_ids, query_ids = np.split(
            tile["node"].to_numpy(), [query_start - start]
        )
        candidates, queries = np.split(
            _to_lossless_dtype(as_matrix(tile["embedding"])), [query_start - start]
        )
        top_idx, _ = top_k_by_sorted_access(
            queries, candidates, min(k, len(candidates))
        )
        scores = np.concatenate(
            [
                candidates[idx] @ query
                for query, idx in zip(queries, top_idx, strict=True)
            ]
        )
        yield pa.record_batch(
            {
                "query_id": np.repeat(query_ids, top_idx.shape[1]),
                "vec_id": candidate_ids[top_idx.ravel()],
                "score": np.clip(scores, _LONG.min, _LONG.max).astype(np.int64),
            }
        )


def _to_lossless_dtype(vectors: np.ndarray) -> np.ndarray:
    """Cast integer vectors to float64 if every scaled score bound stays exact, or to Python integers otherwise."""
    float_vectors = vectors.astype(np.float64)
    max_score = np.square(np.abs(float_vectors).max(axis=0)).sum()
    return (
        float_vectors
        if (max_score + 1) * len(vectors) < 2**52
        else vectors.astype(object)
    )
