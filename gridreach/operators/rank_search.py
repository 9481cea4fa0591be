"""Exact quantiles for groups with any number of distinct values.

Each group's values are counted in narrow histogram buckets, with partial aggregation before the shuffle. Cumulative
counts identify the buckets that contain the target ranks. If such a bucket has one distinct value, that is the result.
Otherwise only those buckets are subdivided and counted again. The number of buckets a task processes per group is
bounded, regardless of the group's row count.
"""

import operator
import sys
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridreach.operators.joins import join_lookup
from gridreach.session import checkpoint

# The first pass splits -256..256 into buckets of width 1/128; out-of-range values go to the two edge buckets.
_BUCKETS_PER_UNIT = 128
_FIRST_PASS_LIMIT = 256.0
# Each later pass splits an unresolved bucket into this many sub-buckets.
_SUBDIVISIONS = 65_536


def search_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    *,
    interpolate: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Compute quantiles of the double column ``value`` for each group. Triggers Spark jobs.

    The result has the keys and one column per named probability; groups without values are omitted. Quantile p is at
    zero-based index p(n-1) of the sorted values. A fractional index is interpolated, or rounded half up if
    ``interpolate`` is false. ``weight`` names a column of row frequencies. Values must not be NaN.
    """
    positions = {name: (F.col("_values") - 1) * p for name, p in probabilities.items()}
    if not interpolate:
        positions = {
            name: F.floor(position + 0.5) for name, position in positions.items()
        }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    has_target_rank = reduce(operator.or_, map(_contains_rank, ranks))

    bucketed = df.filter(F.col("value").isNotNull()).select(
        *keys,
        "value",
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
        F.floor(_clamp(F.col("value"), _FIRST_PASS_LIMIT) * _BUCKETS_PER_UNIT).alias(
            "_band"
        ),
    )
    buckets = checkpoint(_build_histogram(bucketed, keys).filter(has_target_rank))
    is_resolved = F.col("_low").eqNullSafe(F.col("_high"))
    while not buckets.filter(~is_resolved).isEmpty():
        sub_buckets = _subdivide_buckets(
            bucketed, buckets.filter(~is_resolved), keys
        ).filter(has_target_rank)
        buckets = checkpoint(buckets.filter(is_resolved).unionByName(sub_buckets))
    quantiles = (
        _interpolate_at_rank(position).alias(name)
        for name, position in positions.items()
    )
    return buckets.groupBy(*keys, "_values").agg(*quantiles).drop("_values")


def _clamp(value: Column, limit: float) -> Column:
    return F.when(value < -limit, -limit).when(value > limit, limit).otherwise(value)


def _bucket_aggregates() -> list[Column]:
    return [
        F.sum("_weight").alias("_count"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    ]


def _build_histogram(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each bucket's count, min and max, and the count of its group's values in lower buckets (``_below``)."""
    ordered_window = Window.partitionBy(*keys).orderBy("_band")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.groupBy(*keys, "_band")
        .agg(*_bucket_aggregates())
        .select(
            "*",
            F.sum("_count").over(group_window).alias("_values"),
            (F.sum("_count").over(cumulative_window) - F.col("_count")).alias("_below"),
        )
    )


def _subdivide_buckets(
    bucketed: DataFrame, unresolved: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split unresolved buckets and recount. Min and max always get different sub-buckets, so the search terminates."""
    ranges = unresolved.drop("_count").withColumnsRenamed(
        {"_low": "_from", "_high": "_to"}
    )
    in_range_df = join_lookup(bucketed, ranges, [*keys, "_band"]).filter(
        "value BETWEEN _from AND _to"
    )
    value, start, end = (
        _clamp(F.col(name), sys.float_info.max / 2)
        for name in ("value", "_from", "_to")
    )
    sub_bucket_id = F.when(F.col("value") == F.col("_to"), _SUBDIVISIONS + 1).otherwise(
        F.floor(F.try_divide(value - start, end - start) * _SUBDIVISIONS)
    )
    sub_buckets = in_range_df.groupBy(
        *keys, "_band", "_values", "_below", sub_bucket_id.alias("_part")
    ).agg(*_bucket_aggregates())
    cumulative_window = Window.partitionBy(*keys, "_below").orderBy("_low")
    return sub_buckets.withColumn(
        "_below",
        F.col("_below") + F.sum("_count").over(cumulative_window) - F.col("_count"),
    ).drop("_part")


def _contains_rank(rank: Column) -> Column:
    return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_count"))


def _interpolate_at_rank(position: Column) -> Column:
    lower, upper = (
        F.max(F.when(_contains_rank(round_fn(position)), F.col("_low")))
        for round_fn in (F.floor, F.ceil)
    )
    fraction = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
