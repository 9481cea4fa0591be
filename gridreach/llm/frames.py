"""Shared helpers for column expressions and intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.operators.joins import join_salted
from gridreach.session import overridden, apply_tuning_defaults
from gridreach.storage.files import scratch_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitised_text(col_name: str = "text") -> Column:
    """Return a string column with nulls replaced by the empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in the open interval (0, 1) that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    name = unique_column_name(df, "record")
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def join_back(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back onto ``df``, salting skewed keys.

    A plain join would reuse the aggregate's partitioning, which prevents AQE from splitting skewed partitions.
    """
    return join_salted(df, agg_df, [join_key], how)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materialises a DataFrame to temporary shared storage and reads it back.

    Materialised tables survive executor loss, so upstream shuffle files are released as soon as the write completes.
    The tables are valid only inside the context; checkpoint any result that is needed after it exits.
    """
    with scratch_folder(apply_tuning_defaults(spark)) as folder, overridden(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        paths = (f"{folder}/{table_id}" for table_id in count())

        def store(df: DataFrame) -> DataFrame:
            df.write.parquet(path := next(paths))
            return spark.read.schema(df.schema).parquet(path)

        yield store
