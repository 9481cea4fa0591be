"""Near-duplicate detection using SetSketch LSH banding, likelihood-based estimates and exact Jaccard verification.

Documents with identical shingle sets are processed once. In each LSH bucket, all members are first compared with the
pivot (the smallest id), which connects a cluster of near-duplicates in linear time. Members that remain unconnected are
then compared in tiles, so no pair in a bucket is missed. Shingles are shuffled only for documents whose sketches are
similar.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.llm.batches import counts_to_offsets, run_starts, text_ranges
from gridreach.llm.components import Forest, connected_components
from gridreach.llm.frames import join_back, scratch_tables, sanitised_text
from gridreach.llm.set_sketch import SetSketch, estimate_jaccard, shingle_sets
from gridreach.llm.tiles import assign_tiles, map_tiles, tile_bounds, tile_pairs
from gridreach.operators.columns import quoted
from gridreach.session import checkpoint

# A pair is verified unless its Jaccard estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5
_SHINGLES_PER_BATCH = 4096


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_jaccard: float = 0.8,
    sketch: SetSketch = SetSketch(),
    block_documents: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    Documents are connected if their word shingle sets have a Jaccard similarity of at least ``min_jaccard``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.

    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts have no shingles and match
    nothing. Texts are never truncated. Rows with a null id are dropped. Rows with the same id count as one document,
    with the edges of all its texts and the shingle count of the largest. Other columns are ignored.
    """
    matcher = _Matcher(
        shingle_words,
        Fraction(min_jaccard).limit_denominator(10**6),
        sketch,
        block_documents,
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"), sanitised_text().alias("text")
    ).dropna(subset="node")
    with scratch_tables(docs.sparkSession) as materialise:
        sketches = materialise(matcher.sketched(texts, with_shingles=False))
        distinct_sketches = materialise(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint", "n_shingles")
            .agg(
                F.min("node").alias("node"), F.any_value("registers").alias("registers")
            )
        )
        members = materialise(_shared_buckets(distinct_sketches, sketch))
        candidate_texts = texts.join(
            members.select("node").distinct(), "node", "left_semi"
        ).distinct()
        candidates = materialise(matcher.sketched(candidate_texts, with_shingles=True))
        pivot_edges = materialise(
            matcher.links(_build_pivot_buckets(members), candidates)
        )
        remaining_edges = matcher.links(
            materialise(_find_unresolved_buckets(members, pivot_edges)), candidates
        )

        representatives = distinct_sketches.select(
            "fingerprint", F.col("node").alias("parent")
        )
        exact_edges = join_back(sketches, representatives, "fingerprint").select(
            "node", "parent"
        )
        components = connected_components(
            pivot_edges.union(remaining_edges).union(exact_edges), materialise
        )
        sizes = sketches.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
        component = F.coalesce("component_id", "node")
        return checkpoint(
            sizes.join(components, "node", "left").select(
                F.col("node").alias("doc_id"),
                "n_shingles",
                component.alias("component_id"),
                (component == F.col("node")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_jaccard: float = 0.8
) -> DataFrame:
    """Drop near-duplicates from ``docs``, keeping the smallest id in each :func:`near_duplicate_classes` cluster.

    Rows with a null id are kept. Rows with the same id are kept or dropped together.
    """
    duplicate_ids = (
        near_duplicate_classes(docs, shingle_words, min_jaccard)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def _shared_buckets(sketches: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return the members of each LSH bucket that has multiple documents, with its smallest id as ``pivot``."""
    width = 2 * sketch.band_registers
    bands = [
        f"xxhash64({band}, substring(registers, {1 + band * width}, {width}))"
        for band in range(sketch.bands)
    ]
    entries = sketches.selectExpr(
        "node", "n_shingles", f"posexplode(array({', '.join(bands)})) AS (band, bucket)"
    )
    pivots = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return join_back(entries, pivots.filter("pivot < last").drop("last"), "bucket")


def _build_pivot_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per pivot, with the pivot on the left and its candidates from all bands on the right."""
    return members.selectExpr(
        "pivot AS bucket",
        "node",
        "node = pivot AS left",
        "n_shingles",
        "-1 AS band",
        "node AS family",
    ).distinct()


def _find_unresolved_buckets(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the buckets, excluding pivots, that still span multiple clusters (``family``) after applying ``edges``.

    Members of a bucket's largest cluster need not be compared with each other, so they appear only on the right.
    """
    clusters = edges.groupBy("node").agg(F.min("parent").alias("family"))
    non_pivots = members.filter("node != pivot").join(clusters, "node", "left")
    non_pivots = non_pivots.withColumn("family", F.coalesce("family", "node"))
    cluster_sizes = non_pivots.groupBy("bucket", "family").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "family"))["family"].alias("largest"),
        F.count("*").alias("families"),
    )
    sides_expr = (
        "explode(IF(family = largest, array(false), array(false, true))) AS left"
    )
    unresolved = join_back(non_pivots, bucket_stats.filter("families > 1"), "bucket")
    return unresolved.selectExpr(
        "bucket", "node", sides_expr, "n_shingles", "band", "family"
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side sketching and matching steps, with their configuration."""

    shingle_words: int
    threshold: Fraction
    sketch: SetSketch
    block_documents: int

    def sketched(self, texts: DataFrame, *, with_shingles: bool) -> DataFrame:
        """Compute each text's shingle count, registers, and either ``shingles`` or their 128-bit ``fingerprint``."""
        output_col, encode = (
            ("shingles", np.ndarray.tobytes)
            if with_shingles
            else ("fingerprint", xxhash.xxh3_128_digest)
        )

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sub_batch in (
                batch[rows] for batch in batches for rows in text_ranges(batch["text"])
            ):
                shingles, sizes = shingle_sets(sub_batch["text"], self.shingle_words)
                registers = [
                    row.tobytes() for row in self.sketch.registers(shingles, sizes)
                ]
                encoded_sets = [
                    encode(shingles[start:stop])
                    for start, stop in pairwise(counts_to_offsets(sizes))
                ]
                yield pa.record_batch(
                    {
                        "node": sub_batch["node"],
                        "n_shingles": sizes,
                        "registers": registers,
                        output_col: encoded_sets,
                    }
                )

        return texts.mapInArrow(
            sketch_batches,
            f"node long, n_shingles long, registers binary, {output_col} binary",
        )

    def links(self, buckets: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return verified edges that connect similar documents across the two sides of each bucket.

        A block holds about ``block_documents`` short documents, or an equivalent number of shingles from longer ones.
        """
        weight = F.greatest("n_shingles", F.lit(self.block_documents))
        tiled = assign_tiles(buckets, weight, self.block_documents**2).drop(
            "bucket", "n_shingles"
        )
        with_registers = tiled.join(
            candidates.select("node", "n_shingles", "registers"), "node"
        )
        likely_matches = map_tiles(
            with_registers, self._likely_rows, "tile long, left boolean, node long"
        )
        with_shingles = likely_matches.join(
            candidates.select("node", "shingles"), "node"
        )
        return map_tiles(with_shingles, self._verified_links, "node long, parent long")

    def _likely_rows(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Keep the rows with a likely match in their tile. Each pair is checked only in its first matching band."""
        registers = np.frombuffer(
            b"".join(batch["registers"].to_pylist()), np.uint16
        ).reshape(batch.num_rows, -1)
        sizes, band, cluster = (
            batch[name].to_numpy() for name in ("n_shingles", "band", "family")
        )
        digests = self.sketch.band_digests(registers)
        has_match = np.zeros(batch.num_rows, bool)
        min_estimate = self.threshold - _STANDARD_ERRORS * math.sqrt(
            self.threshold * (1 - self.threshold) / self.sketch.size
        )
        for left, right in tile_pairs(batch):
            should_compare = (
                (digests[left] == digests[right]).argmax(axis=1) >= band[left]
            ) & (cluster[left] != cluster[right])
            left = left[should_compare]
            right = right[should_compare]
            is_similar = (
                estimate_jaccard(
                    registers[left], registers[right], sizes[left], sizes[right]
                )
                >= min_estimate
            )
            has_match[left[is_similar]] = has_match[right[is_similar]] = True
        yield batch.select(["tile", "left", "node"]).filter(has_match)

    def _verified_links(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in batch["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        forest = Forest(batch["node"].to_numpy())
        for start, middle, end in zip(*tile_bounds(batch), strict=True):
            intersection = _intersection_sizes(sets[middle:end], sets[start:middle])
            union = sizes[middle:end, None] + sizes[start:middle] - intersection
            left, right = np.nonzero(
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            forest.join(middle + left, start + right)
        yield pa.record_batch({"node": forest.nodes, "parent": forest.parents}).filter(
            forest.nodes != forest.parents
        )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying incidence matrices."""
    elements = np.sort(np.concatenate(left))
    elements = elements[run_starts(elements)]
    counts = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        _incidence_matrices(left, elements),
        _incidence_matrices(right, elements),
        strict=True,
    ):
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _incidence_matrices(
    sets: list[np.ndarray], elements: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` over the sorted ``elements``, in column blocks of bounded width."""
    values = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    column = np.searchsorted(elements[:-1], values)
    found = elements[column] == values
    for start in range(0, len(elements), _SHINGLES_PER_BATCH):
        block = np.zeros(
            (len(sets), min(_SHINGLES_PER_BATCH, len(elements) - start)), np.float32
        )
        in_block = found & (column >= start) & (column < start + _SHINGLES_PER_BATCH)
        block[set_ids[in_block], column[in_block] - start] = 1
        yield block
