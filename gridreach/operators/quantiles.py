"""Exact medians and quantiles of signal levels, for groups of any size.

The input is scanned once to build value counts per group and column. The shuffle key includes the value, which spreads
out even heavily skewed groups. Spark's ``percentile`` then merges each group's counts. That is only safe at low
cardinality, so it receives only values on the scanner's scale: hundredths of a decibel within a fixed range. Groups
with off-scale values fall back to a distributed rank search over the same counts.

Counting barely reduces small groups, whose values are mostly distinct. Jobs with many such groups first repartition to
co-locate each group in one task, where ``percentile`` runs directly, without value counts or another shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.operators.columns import quoted
from gridreach.operators.joins import join_lookup, join_null_safe
from gridreach.operators.rank_search import search_quantiles
from gridreach.session import (
    SHUFFLE_PARTITIONS,
    checkpoint,
    overridden,
    shuffle_partitions,
)

# Columns added by spread_for_counting.
GRAND_TOTAL_COLUMN = "_whole"
_SALT_COLUMN = "_share"

# The scale runs from -1000 to 1000 in hundredths, so a group never keeps more than 200,001 counts per column.
_SCALE_LIMIT = 1000
_STEPS_PER_UNIT = 100
# A task holds a count for nearly every input value, at about 100 bytes each.
_VALUES_PER_TASK = 4_000_000
# Salt buckets hash unevenly across tasks, so target this average load factor to leave headroom.
_MEAN_FILL = 0.25
_SALT_BUCKETS_PER_TASK = 4


@contextmanager
def spread_for_counting(
    frame: DataFrame, together: Sequence[str], values_per_row: int
) -> Iterator[DataFrame]:
    """Yield the input repartitioned to limit per-task memory use. Triggers Spark jobs.

    Spark sizes tasks by compressed input bytes, regardless of how rows expand later. Here, rows with the same
    ``together`` key are co-located in one task and flagged in ``GRAND_TOTAL_COLUMN``, unless they would fill much of
    the task or exceed a shuffle partition. Such hot keys are salted by row position in a checkpoint, which spreads
    duplicates and is stable across task retries. Compute the quantiles inside the ``with`` block, so the shuffles that
    merge the counts also have enough partitions.
    """
    spark = frame.sparkSession
    checkpointed = checkpoint(frame)
    group_sizes = checkpoint(
        checkpointed.groupBy(*together).agg(F.count("*").alias("_rows"))
    )
    total_rows = group_sizes.agg(F.zeroifnull(F.sum("_rows"))).first()[0]
    num_tasks = math.ceil(total_rows * values_per_row / (_VALUES_PER_TASK * _MEAN_FILL))
    num_partitions = max(num_tasks, spark.sparkContext.defaultParallelism)
    rows_per_bucket = max(
        total_rows
        // max(num_partitions * _SALT_BUCKETS_PER_TASK, shuffle_partitions(spark)),
        1,
    )
    hot_keys = group_sizes.select(
        *together, F.ceil(F.col("_rows") / rows_per_bucket).alias("_shares")
    ).filter("_shares > 1")
    repartitioned = (
        join_lookup(
            checkpointed.withColumn("_place", F.monotonically_increasing_id()),
            hot_keys,
            together,
            "left",
        )
        .withColumns(
            {
                _SALT_COLUMN: F.hash(*together, F.expr("_place % _shares")),
                GRAND_TOTAL_COLUMN: F.isnull("_shares"),
            }
        )
        .drop("_place", "_shares")
        .repartition(num_partitions, _SALT_COLUMN)
    )
    with (
        overridden(spark, SHUFFLE_PARTITIONS, num_tasks)
        if num_tasks > shuffle_partitions(spark)
        else nullcontext()
    ):
        yield repartitioned


def group_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    *aggregates: Column,
    weight: str | None = None,
    whole: Column | None = None,
) -> DataFrame:
    """Return one row per group with its keys, ``aggregates``, and an array of quantiles under each column's name.

    Quantile p is interpolated at index p(n-1) of the sorted values; the array is null if there are no values. Columns
    must be doubles without NaN. ``weight`` gives each row's frequency. Triggers Spark jobs.

    For input from :func:`spread_for_counting`, ``whole`` is true for groups co-located in one task and false otherwise.
    """
    value_cols = [f"_value_{index}" for index in range(len(columns))]
    # Adding zero normalises -0.0 to 0.0, so the two are counted as one value.
    normalised = frame.selectExpr(
        "*",
        *(f"{quoted(name)} + 0 AS {value}" for name, value in zip(columns, value_cols)),
    )
    distributed_df = normalised if whole is None else normalised.filter(~whole)
    counts = distributed_df.groupingSets(
        [list(keys), *([*keys, value] for value in value_cols)], *keys, *value_cols
    ).agg(
        F.expr(f"sum({weight or 1}) AS _rows"),
        (F.grouping_id() == 2 ** len(value_cols) - 1).alias("_whole_group"),
        *aggregates,
    )
    if whole is None:
        return _merge_counts(
            checkpoint(counts), keys, columns, value_cols, probabilities
        )

    quantiles = (
        _percentile(value, probabilities, weight or "1").alias(name)
        for name, value in zip(columns, value_cols)
    )
    colocated_stats = (
        normalised.filter(whole)
        .groupBy(_SALT_COLUMN, *keys)
        .agg(*aggregates, *quantiles)
        .drop(_SALT_COLUMN)
    )
    # Checkpoint co-located and distributed groups in one job so they reuse the same input shuffle.
    combined = checkpoint(colocated_stats.unionByName(counts, allowMissingColumns=True))
    is_count_row = F.col("_whole_group").isNotNull()
    merged = _merge_counts(
        combined.filter(is_count_row).select(*map(quoted, counts.columns)),
        keys,
        columns,
        value_cols,
        probabilities,
    )
    return merged.unionByName(
        combined.filter(~is_count_row).select(*map(quoted, colocated_stats.columns))
    )


def group_medians(
    frame: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
    weight: str | None = None,
    whole: Column | None = None,
) -> DataFrame:
    """Return one row per group with its keys, ``aggregates``, and each column's exact median under the same name."""
    quantiles = group_quantiles(
        frame, keys, columns, [0.5], *aggregates, weight=weight, whole=whole
    )
    return quantiles.withColumns(
        {name: F.expr(f"{quoted(name)}[0]") for name in columns}
    )


def _merge_counts(
    counts: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    value_cols: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Merge value counts into each group's aggregates and the quantiles of ``value_cols``, aliased to ``columns``."""
    aggregate_cols = counts.columns[counts.columns.index("_whole_group") + 1 :]
    group_stats = checkpoint(
        counts.groupBy(*keys).agg(
            *(
                F.expr(f"max(IF(_whole_group, {quoted(name)}, NULL))").alias(name)
                for name in aggregate_cols
            ),
            *(
                _percentile(
                    f"IF({_off_scale(value)}, NULL, {value})", probabilities, "_rows"
                ).alias(name)
                for name, value in zip(columns, value_cols)
            ),
            F.expr(
                f"count_if({' OR '.join(map(_off_scale, value_cols))}) > 0 AS _off_scale"
            ),
        )
    )
    off_scale_keys = group_stats.filter("_off_scale").select(*keys)
    if off_scale_keys.isEmpty():
        return group_stats.drop("_off_scale")

    corrected_quantiles = {
        name: F.expr(f"IF(_off_scale, _searched[{index}], {quoted(name)})")
        for index, name in enumerate(columns)
    }
    fallback_df = _search_column_quantiles(
        checkpoint(join_lookup(counts, off_scale_keys, keys, "left_semi")),
        keys,
        value_cols,
        probabilities,
    )
    return (
        join_null_safe(group_stats, fallback_df, keys, "left")
        .withColumns(corrected_quantiles)
        .drop("_off_scale", "_searched")
    )


def _percentile(value: str, probabilities: Sequence[float], weight: str) -> Column:
    return F.expr(
        f"percentile({value}, array({', '.join(f'{p}D' for p in probabilities)}), {weight})"
    )


def _off_scale(name: str) -> str:
    value = quoted(name)
    return f"(abs({value}) > {_SCALE_LIMIT} OR rint({value} * {_STEPS_PER_UNIT}) / {_STEPS_PER_UNIT} != {value})"


def _search_column_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Run a rank search per group, returning ``_searched``: a map from column index to its array of quantiles."""
    named_probabilities = {
        f"_quantile_{index}": p for index, p in enumerate(probabilities)
    }
    exploded_values = F.posexplode(F.array(*map(quoted, columns))).alias(
        "_column", "value"
    )
    unpivoted = counts.select(*keys, "_rows", exploded_values)
    return (
        search_quantiles(
            unpivoted, [*keys, "_column"], named_probabilities, weight="_rows"
        )
        .groupBy(*keys)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("_column", F.array(*named_probabilities)))
            ).alias("_searched")
        )
    )
