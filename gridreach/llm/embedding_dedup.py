"""Near-duplicate detection for embeddings using multi-probe cross-polytope LSH (Andoni et al., 2015).

Each hash function applies a pseudo-random rotation and returns the nearest signed axis; a table's bucket key
concatenates several hashes. Every vector is assigned to one bucket per table and also probes the next closest buckets.
Candidate pairs are verified with exact cosine similarity. Identical vectors are hashed once, and only vectors with a
bucket collision are shuffled for verification.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.llm.components import Forest, connected_components
from gridreach.llm.frames import scratch_tables
from gridreach.llm.tiles import assign_tiles, map_tiles, tile_pairs
from gridreach.llm.vectors import as_matrix, finite_vectors
from gridreach.session import checkpoint

_ROTATION_STEPS = 3
_COMPONENTS_PER_BATCH = 2**14


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH index parameters. For 64 dimensions, the defaults give over 99% recall at cosine similarity 0.9.

    Increasing ``hashes`` by one reduces random collisions by a factor of twice the dimension, and requires more
    ``tables`` or ``probes`` for the same recall.
    """

    tables: int = 10
    hashes: int = 3
    probes: int = 8
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table, starting with the vector's own bucket."""
        padded_dim = 1 << (max(vectors.shape[1], self.probes) - 1).bit_length()
        shape = (self.tables, _ROTATION_STEPS, padded_dim, self.hashes, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        columns = np.zeros((padded_dim, 1, len(vectors)), np.float32)
        columns[: vectors.shape[1], 0] = vectors.T
        chunks = np.array_split(
            columns,
            min(len(vectors), 1 + columns.size // _COMPONENTS_PER_BATCH),
            axis=2,
        )
        by_table = [
            np.concatenate([self._probed(_rotate(chunk, steps)) for chunk in chunks])
            for steps in signs
        ]
        return (
            np.stack(by_table, axis=1) * self.tables + np.arange(self.tables)[:, None]
        )

    def _probed(self, rotated: np.ndarray) -> np.ndarray:
        """Return the lowest-cost buckets (one signed axis per hash), ranked by squared gap to the nearest axes."""
        dim, _, size = rotated.shape
        buckets = np.zeros((size, 1), np.int64)
        costs = np.zeros((size, 1), np.float32)
        for coordinates in rotated.transpose(1, 2, 0):
            axes = np.argsort(-np.abs(coordinates), axis=1, kind="stable")[
                :, : self.probes
            ]
            nearest = np.take_along_axis(coordinates, axes, axis=1)
            axis_costs = np.square(np.abs(nearest[:, :1]) - np.abs(nearest))
            buckets = (
                buckets[:, :, None] * 2 * dim + (2 * axes + (nearest < 0))[:, None]
            ).reshape(size, -1)
            costs = (costs[:, :, None] + axis_costs[:, None]).reshape(size, -1)
            top_k = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets = np.take_along_axis(buckets, top_k, axis=1)
            costs = np.take_along_axis(costs, top_k, axis=1)
        return buckets


def embedding_duplicate_classes(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    index: CrossPolytopeHash = CrossPolytopeHash(),
    block_vectors: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they are an LSH candidate pair and their double-precision cosine similarity is at least
    ``min_cosine``. ``component_id`` is the minimum id in the connected component. Identical vectors are always linked.
    Null vectors, zero vectors and vectors with a null or non-finite element are never linked, nor are vectors of
    different dimensions. Rows with a null id are dropped, duplicate ids count once, and other columns are ignored.
    """
    with scratch_tables(embeddings.sparkSession) as store:
        vectors = store(finite_vectors(embeddings))
        distinct = store(
            vectors.filter(F.exists("embedding", lambda x: x != 0))
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        hashed = store(
            distinct.mapInArrow(
                partial(_hash_batches, index=index), "node long, buckets array<long>"
            )
        )
        tiled = (
            assign_tiles(_explode_buckets(hashed, index), F.lit(1), block_vectors)
            .drop("bucket")
            .join(distinct, "node")
        )
        verify = partial(_verify_tiles, index=index, min_cosine=min_cosine)
        edges = store(map_tiles(tiled, verify, "node long, parent long, links long"))

        component = F.coalesce("component_id", "node", "vec_id")
        clusters = distinct.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        ).join(connected_components(edges, store), "node", "left")
        return checkpoint(
            vectors.join(clusters, "embedding", "left").select(
                "vec_id",
                F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
                component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"),
            )
        )


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalised fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    for level in range(len(columns).bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        ).reshape(columns.shape)
    return columns


def _rotate(columns: np.ndarray, steps: np.ndarray) -> np.ndarray:
    for signs in steps:
        columns = hadamard(columns * signs)
    return columns


def _explode_buckets(hashed: DataFrame, index: CrossPolytopeHash) -> DataFrame:
    """Emit a left-side row for each bucket a vector probes, and a right-side row for each bucket it is assigned to."""
    is_own_bucket = F.col("place") % index.probes == 0
    sides = F.when(is_own_bucket, F.array(F.lit(True), F.lit(False))).otherwise(
        F.array(F.lit(True))
    )
    probes = hashed.select("node", F.posexplode("buckets").alias("place", "bucket"))
    table = (F.col("place") / index.probes).cast("int")
    return probes.select(
        "bucket", "node", table.alias("table"), F.explode(sides).alias("left")
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield rows and vectors grouped by dimension. Vectors are scaled by a power of two so squaring cannot overflow."""
    dims = batch["embedding"].value_lengths()
    for dim in dims.unique():
        rows = batch.filter(pc.equal(dims, dim))
        vectors = as_matrix(rows["embedding"]).astype(np.float64)
        yield rows, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _hash_batches(
    batches: Iterator[pa.RecordBatch], index: CrossPolytopeHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in _group_by_dimension(batch):
            buckets = pa.FixedSizeListArray.from_arrays(
                index.buckets(vectors).ravel(), index.tables * index.probes
            )
            yield pa.record_batch(
                {"node": rows["node"], "buckets": buckets.cast(pa.list_(pa.int64()))}
            )


def _verify_tiles(
    batch: pa.RecordBatch, index: CrossPolytopeHash, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs in these tiles and yield each linked node's minimum connected node and link count."""
    for rows, vectors in _group_by_dimension(batch):
        nodes, tables, copies = (
            rows[name].to_numpy() for name in ("node", "table", "copies")
        )
        forest = Forest(nodes)
        norms = np.linalg.norm(vectors, axis=1)
        n_links = np.zeros(len(forest.nodes), np.int64)
        buckets = np.zeros((len(nodes), index.tables, index.probes), np.int64)
        is_hashed = np.zeros(len(nodes), bool)
        for left, right in tile_pairs(rows):
            cosine = np.einsum("ij,ij->i", vectors[left], vectors[right]) / (
                norms[left] * norms[right]
            )
            is_match = (cosine >= min_cosine) & (nodes[left] != nodes[right])
            left, right = left[is_match], right[is_match]
            if len(
                unhashed := np.union1d(left[~is_hashed[left]], right[~is_hashed[right]])
            ):
                buckets[unhashed], is_hashed[unhashed] = (
                    index.buckets(vectors[unhashed]),
                    True,
                )
            left, right = _deduplicate_pairs(left, right, nodes, tables, buckets)
            forest.join(left, right)
            np.add.at(n_links, forest.place[left], copies[right])
            np.add.at(n_links, forest.place[right], copies[left])
        yield pa.record_batch(
            {"node": forest.nodes, "parent": forest.parents, "links": n_links}
        ).filter(n_links > 0)


def _deduplicate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    nodes: np.ndarray,
    tables: np.ndarray,
    buckets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the first collision of each pair, so it is counted once without coordination between tasks.

    The lowest table index wins. If both vectors probe each other's bucket in that table, keep the pair with the
    smaller node id on the left.
    """
    for table in range(buckets.shape[1]):
        probing = buckets[left, table]
        probed = buckets[right, table]
        forward_hit = (probing == probed[:, :1]).any(axis=1)
        reverse_hit = (probed == probing[:, :1]).any(axis=1)
        seen_earlier = (table < tables[left]) & (forward_hit | reverse_hit)
        is_mirrored = (
            (table == tables[left]) & reverse_hit & (nodes[right] < nodes[left])
        )
        left = left[~(seen_earlier | is_mirrored)]
        right = right[~(seen_earlier | is_mirrored)]
    return left, right
