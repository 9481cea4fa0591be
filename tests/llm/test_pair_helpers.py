"""Tests for tiled pair generation and connected components."""

from collections import Counter
from itertools import pairwise, product
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from gridreach.llm.components import connected_components
from gridreach.llm.frames import scratch_tables
from gridreach.llm.tiles import assign_tiles, map_tiles, tile_pairs
from gridreach.session import overridden
from tests.llm.corpus import reference_connected_components
from tests.support import assert_same_rows, create_dataframe


def test_emits_each_pair_once_and_splits_skewed_buckets(spark):
    buckets = {
        0: (range(60), range(100, 190)),
        1: ([1], [2, 3]),
        2: ([4], []),
        3: ([5], [5]),
    }
    rows = [
        (bucket, node, not side)
        for bucket, sides in buckets.items()
        for side, nodes in enumerate(sides)
        for node in nodes
    ]
    tiled_df = assign_tiles(
        create_dataframe(spark, "bucket long, node long, left boolean", rows),
        F.lit(1),
        10,
    )

    def generate_pairs(batch):
        for left, right in tile_pairs(batch):
            yield pa.record_batch(
                {"a": batch["node"].take(left), "b": batch["node"].take(right)}
            )

    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert_same_rows(
            map_tiles(tiled_df, generate_pairs, "a long, b long"),
            [*product(*buckets[0]), (1, 2), (1, 3)],
        )
    assert max(Counter(row.tile for row in tiled_df.collect()).values()) <= 40


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = Random(1)
    chain = rng.sample(range(-50, 50), 100)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(100, 400)),
        (1000, 1000),
        (1001, 1002),
        (1001, 1002),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark) as store:
        components_df = connected_components(
            create_dataframe(spark, "parent long, node long", map(sorted, edges)), store
        )
        assert_same_rows(
            components_df,
            [
                (node, component_id)
                for node, component_id in expected.items()
                if node != component_id
            ],
        )
