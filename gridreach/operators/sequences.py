"""Lag and run detection (gaps and islands) over long ordered sequences.

A window over an entire sequence would run in one task, and one file can contain a large share of all readings. Each
sequence is therefore split into blocks of consecutive positions, which are processed independently and linked through
one summary row per block. If there are too many summary rows for one task, they are split into blocks recursively.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridreach.session import checkpoint

BLOCK_POSITIONS = 16_384


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    block_size: int = BLOCK_POSITIONS,
) -> DataFrame:
    """Add each row's ``block`` and a ``previous`` struct with the preceding row in its sequence (null for the first).

    ``position_col`` holds integers and may have gaps. Rows with equal keys and position are duplicates and count once.
    """
    value_cols = [name for name in df.columns if name not in keys]
    blocked = df.withColumn("block", F.expr(f"{position_col} DIV {block_size}"))

    # Copy each block's last row into the next non-empty block, where it sorts first.
    last_row = F.struct(
        *(F.max_by(name, position_col).alias(name) for name in value_cols)
    )
    last_rows = blocked.groupBy(*keys, "block").agg(last_row.alias("value"))
    boundary_rows = (
        _forward_fill_blocks(last_rows, keys, block_size)
        .dropna(subset="before")
        .select(*keys, "block", "before.*")
    )
    return (
        blocked.distinct()
        .withColumn("own", F.lit(True))
        .unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            "previous",
            F.lag(F.struct(*value_cols)).over(
                Window.partitionBy(*keys, "block").orderBy(position_col)
            ),
        )
        .filter("own")
        .drop("own")
    )


def summarize_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    continues_col: str,
    amount_col: str,
    block_size: int = BLOCK_POSITIONS,
) -> DataFrame:
    """Aggregate the output of :func:`with_previous` into runs. A new run starts where ``continues_col`` is false.

    Each run has its keys, its ``first`` and ``last`` position, its row count (``rows``) and the ``total`` of
    ``amount_col``, excluding the first row.
    """
    block_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_runs = checkpoint(
        df.withColumn(
            "first",
            F.max(F.when(~F.col(continues_col), F.col(position_col))).over(
                block_window
            ),
        )
        .groupBy(*keys, "block", "first")
        .agg(
            F.max(position_col).alias("last"),
            F.count("*").alias("rows"),
            F.sum(F.when(F.col(continues_col), F.col(amount_col)).otherwise(0)).alias(
                "total"
            ),
        )
    )

    # A partial run with no start position continues the last run that started in an earlier block.
    last_starts = partial_runs.groupBy(*keys, "block").agg(
        F.max("first").alias("value")
    )
    open_runs = _forward_fill_blocks(last_starts, keys, block_size).withColumnRenamed(
        "before", "first"
    )
    continued_runs = (
        partial_runs.filter(F.col("first").isNull())
        .drop("first")
        .join(open_runs, [*keys, "block"])
    )
    return (
        partial_runs.filter(F.col("first").isNotNull())
        .unionByName(continued_runs)
        .groupBy(*keys, "first")
        .agg(
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
            F.sum("total").alias("total"),
        )
    )


def _forward_fill_blocks(
    blocks: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """For each ``block``, return the last non-null ``value`` of earlier blocks as ``before``, using bounded windows."""

    def get_previous_value(*partition_cols: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last("value", ignorenulls=True).over(preceding_window)

    checkpointed = checkpoint(blocks)
    if checkpointed.groupBy(*keys).count().filter(F.col("count") > max_rows).isEmpty():
        return checkpointed.select(
            *keys, "block", get_previous_value(*keys).alias("before")
        )

    nested = checkpointed.withColumn("outer", F.expr(f"block DIV {max(max_rows, 2)}"))
    last_values = nested.groupBy(*keys, "outer").agg(
        F.expr("max_by(value, IF(value IS NULL, NULL, block))")
    )
    boundary_values = _forward_fill_blocks(
        last_values.toDF(*keys, "block", "value"), keys, max_rows
    ).toDF(*keys, "outer", "before")
    previous_value = F.coalesce(get_previous_value(*keys, "outer"), "before").alias(
        "before"
    )
    return nested.join(boundary_values, [*keys, "outer"]).select(
        *keys, "block", previous_value
    )
