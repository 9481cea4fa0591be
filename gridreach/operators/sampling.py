"""Reproducible random sampling. Rows are selected by a seeded hash, so a retried task samples the same rows."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.operators.joins import join_null_safe
from gridreach.operators.ranking import top_per_group

_RANDOM_BITS = 53


def sample_fraction(scan: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a file scan with the given probability, with no shuffle. Duplicates are sampled independently.

    Parquet rows are hashed by file and row index, so the sample is the same on any cluster. For other sources, the
    sample is reproducible as long as Spark partitions the input the same way.
    """
    try:
        metadata = scan.metadataColumn("_metadata")
        row_hash = F.xxhash64(
            F.lit(seed),
            metadata["file_name"],
            metadata["file_size"],
            metadata["row_index"],
        )
        return scan.filter(
            F.shiftrightunsigned(row_hash, 64 - _RANDOM_BITS)
            < int(fraction * 2**_RANDOM_BITS)
        )
    except AnalysisException:
        return scan.sample(fraction, seed)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group, or all rows of a smaller group. ``id_cols`` must uniquely identify each row.

    Each sampled row gets its ``pick_no``, its ``group_rows``, and a ``weight`` that scales the sample to the group.
    """
    order_by = [F.xxhash64(F.lit(seed), *id_cols), *map(F.col, id_cols)]
    sampled = top_per_group(df, keys, order_by, size, "pick_no")
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    return join_null_safe(sampled, group_sizes, keys).withColumn(
        "weight", F.expr(f"group_rows / least(group_rows, {size})")
    )
