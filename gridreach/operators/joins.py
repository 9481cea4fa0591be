"""Join large tables with potentially skewed keys to lookup tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gridreach.operators.columns import quoted
from gridreach.session import checkpoint, shuffle_partitions

# Session config key for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_LIMIT_CONF = "gridreach.broadcastLimitBytes"
_DEFAULT_LIMIT_BYTES = 64 * 1024**2
_SLOT_BYTES = 8
# Maximum number of keys that Spark's frequent-items sketch can track.
_SKETCH_CAPACITY = 1_000_000
_SALT_BUCKETS_PER_PARTITION = 16
_MIN_ROWS_PER_SALT_BUCKET = 16


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a lookup table fits within the broadcast limit. Only variable-length columns are scanned."""
    row_bytes = " + ".join(
        _size_in_bytes(quoted(field.name), field.dataType) for field in lookup.schema
    )
    limit = int(
        lookup.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(_DEFAULT_LIMIT_BYTES))
    )
    return lookup.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= limit


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is within the limit. Larger lookups use a shuffle join."""
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left or semi join that tolerates key skew in ``df``.

    A small lookup is broadcast to avoid shuffling ``df``. Otherwise the hot keys are salted.
    """
    if is_broadcastable(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, how)


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform the salted shuffle join used by :func:`join_lookup`, for lookups that grow with the input.

    Hot keys are detected with a sketch and split into salt buckets in proportion to their row counts. Only the
    lookup rows for those keys are replicated.
    """
    num_buckets = _salt_buckets_per_key(df, keys)
    # The input partition ID is stable on task retry (unlike a random salt) and spreads duplicates (unlike a hash).
    salted = df.withColumn("_salt", F.spark_partition_id() % num_buckets)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_null_safe(salted, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping one copy of each join key."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_keeping_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Inner join on two differently named keys. Reject duplicate column names, which cannot be exported."""
    if duplicate_names := sorted(
        {name.lower() for name in left.columns}
        & {name.lower() for name in right.columns}
    ):
        raise ValueError(f"Both sides of the join have the columns {duplicate_names}.")
    return left.join(right, F.col(left_key) == F.col(right_key))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never shuffles an entire group to one task."""
    checkpointed = checkpoint(df)
    return join_lookup(checkpointed, checkpointed.groupBy(*keys).agg(*aggregates), keys)


def _size_in_bytes(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        size_sql = " + ".join(
            _size_in_bytes(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({value_sql}, 0L, (total, item) -> total + {_size_in_bytes('item', data_type.elementType)})"
    elif isinstance(data_type, StringType | BinaryType):
        size_sql = f"octet_length({value_sql})"
    else:
        return f"{_SLOT_BYTES}L"
    return f"coalesce({size_sql}, 0) + {_SLOT_BYTES}L"


def _salt_buckets_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt bucket count for a row's key: 1, unless the key alone would fill much of a shuffle partition."""
    key_hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    total_buckets = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    # At most total_buckets // 2 keys can qualify for two or more buckets.
    max_hot_keys, max_tracked = (
        min(count, _SKETCH_CAPACITY)
        for count in (total_buckets // 2, 64 * total_buckets)
    )
    sketch = df.selectExpr(f"{key_hash_sql} AS key").selectExpr(
        "count(*)", f"approx_top_k(key, {max_hot_keys}, {max_tracked})"
    )
    total_rows, top_keys = sketch.first()
    buckets_by_key = {
        key_hash: min(
            total_buckets * count // total_rows, count // _MIN_ROWS_PER_SALT_BUCKET
        )
        for key_hash, count in top_keys
    }
    cases = " ".join(
        f"WHEN {key_hash}L THEN {buckets}"
        for key_hash, buckets in buckets_by_key.items()
        if buckets > 1
    )
    return F.expr(f"CASE {key_hash_sql} {cases} ELSE 1 END" if cases else "1")
