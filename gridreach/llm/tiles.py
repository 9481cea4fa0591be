"""Pairwise comparison of the left and right rows in buckets of any size, without materialising the pairs as rows.

Each side of a bucket is split into blocks of bounded weight, and a tile pairs one left block with one right block.
Every left-right pair in a bucket falls in exactly one tile, and a skewed bucket is spread across many tasks.
Input rows need a ``bucket``, a ``node`` that identifies the item being compared, and a boolean ``left`` flag.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.llm.batches import bounded_ranges, ragged_range, run_starts
from gridreach.llm.frames import join_back
from gridreach.session import shuffle_partitions

_PAIRS_PER_BATCH = 8192


def assign_tiles(df: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Replicate each row to its tiles, dropping buckets that have an empty side or only one distinct node."""
    is_left = F.col("left")
    block_counts_df = df.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(is_left, weight)) / block_weight).alias("left_blocks"),
        F.ceil(F.sum(F.when(~is_left, weight)) / block_weight).alias("right_blocks"),
        (F.min("node") < F.max("node")).alias("mixed"),
    )
    joined_df = join_back(
        df, block_counts_df.filter("mixed").dropna().drop("mixed"), "bucket"
    )
    return explode_tiles(joined_df, F.col("left_blocks"), F.col("right_blocks")).select(
        "tile", *df.columns
    )


def explode_tiles(
    df: DataFrame, left_blocks: Column, right_blocks: Column
) -> DataFrame:
    """Replicate each row to its tiles, given the block count on each side of its bucket."""
    is_left = F.col("left")
    opposite = F.col("opposite")
    block = F.pmod(
        F.xxhash64("node"), F.when(is_left, left_blocks).otherwise(right_blocks)
    )
    opposite_blocks = F.sequence(
        F.lit(0).cast("long"), F.when(is_left, right_blocks).otherwise(left_blocks) - 1
    )
    tile = F.xxhash64(
        "bucket",
        F.when(is_left, block).otherwise(opposite),
        F.when(is_left, opposite).otherwise(block),
    )
    return (
        df.withColumn("opposite", F.explode(opposite_blocks))
        .withColumn("tile", tile)
        .drop("opposite")
    )


def map_tiles(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, each with its right rows first. Small tiles are batched together."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from func(batch)

    # Tiles cost far more to process than their byte size suggests, so AQE must not coalesce these partitions.
    partitioned_df = df.repartition(shuffle_partitions(df.sparkSession), "tile")
    return partitioned_df.sortWithinPartitions("tile", "left").mapInArrow(
        process_partition, schema
    )


def tile_bounds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the right-side start, left-side start and end offsets of each tile in a batch."""
    starts = run_starts(batch["tile"].to_numpy())
    right_counts = np.add.reduceat(
        ~batch["left"].to_numpy(zero_copy_only=False), starts, dtype=np.int64
    )
    return starts, starts + right_counts, np.append(starts[1:], batch.num_rows)


def tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of every left-right pair within each tile, in chunks of bounded size."""
    starts, splits, ends = tile_bounds(batch)
    left_idx = ragged_range(splits, ends - splits)
    right_starts = np.repeat(starts, ends - splits)
    right_counts = np.repeat(splits - starts, ends - splits)
    for chunk in bounded_ranges(right_counts, _PAIRS_PER_BATCH):
        yield np.repeat(left_idx[chunk], right_counts[chunk]), ragged_range(
            right_starts[chunk], right_counts[chunk]
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_tile_start = int(run_starts(batch["tile"].to_numpy())[-1])
        if last_tile_start or (buffer and buffer[0]["tile"][0] != batch["tile"][0]):
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)
