"""Deduplication and top-N per group. Each task reduces its rows before the shuffle, so hot keys shuffle few rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridreach.operators.columns import quoted
from gridreach.operators.joins import join_lookup
from gridreach.session import checkpoint


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row that sorts last by ``order_by`` for each key. Null is treated as a regular key value."""
    payload = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    packed = df.withColumns(
        {
            "_row": payload,
            "_order": F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0]),
        }
    )
    last_rows = packed.groupBy(*keys).agg(F.max_by("_row", "_order").alias("_row"))
    return last_rows.select(*keys, "_row.*").selectExpr(*map(quoted, df.columns))


def one_per_key(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Keep one arbitrary but deterministic row per key. Rows with equal ``id_cols`` must be exact duplicates.

    Rows are selected by a hash of those columns alone, which avoids sorting the discarded rows of a wide table.
    """
    hashed = df.withColumn("_lot", F.xxhash64(*id_cols))
    min_hashes = checkpoint(
        hashed.groupBy(*keys).agg(F.min("_lot").alias("_lot")).select("_lot")
    )
    return last_per_key(
        join_lookup(hashed, min_hashes, ["_lot"], "left_semi").drop("_lot"),
        keys,
        id_cols,
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark plans this rank filter as a per-task limit before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)
