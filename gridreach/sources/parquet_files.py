"""Read directories of Parquet extracts with different schemas.

An extract is a single Parquet file or a directory of ``part-`` files. It is named by its path relative to the root
directory, except that a ``file_name=...`` partition is named after the source file URL-encoded in its value.
"""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gridreach.functions.text import text_array
from gridreach.operators.columns import exact_name, alias_with_sanitised_names, quoted
from gridreach.session import checkpoint
from gridreach.storage import files, task_files

# Provenance column that identifies each row's source extract.
EXTRACT_COLUMN = "source_extract"
_PARTITION_PREFIX = "file_name="


class ExtractGroup(NamedTuple):
    """Extracts that share a schema: their names, and their rows tagged with the extract name."""

    names: DataFrame
    rows: DataFrame

    def stored_types(self) -> DataFrame:
        """Return each extract's columns with their 1-based ``position`` and ``stored_type``."""
        fields = self.rows.drop(EXTRACT_COLUMN).schema
        columns_df = self.names.select(
            EXTRACT_COLUMN, F.posexplode(text_array(map(exact_name, fields)))
        )
        stored_type = text_array(field.dataType.simpleString() for field in fields)[
            F.col("pos")
        ]
        return columns_df.select(
            EXTRACT_COLUMN, "col", F.col("pos") + 1, stored_type
        ).toDF(EXTRACT_COLUMN, "column_name", "position", "stored_type")


def extract_folder(file_name: str) -> str:
    """Return the partition directory name for a source file's extract."""
    return _PARTITION_PREFIX + quote(file_name, safe="")


def read_extracts(
    spark: SparkSession, root_dir: str, *, skip: Sequence[str] = ()
) -> list[ExtractGroup]:
    """Read the Parquet files under ``root_dir`` with one scan per distinct schema, excluding directories in ``skip``.

    Spark's ``mergeSchema`` fails when a column's type differs between files. Footers are read on the executors.
    """
    listing_df, extract_name = files.list_files(
        spark, root_dir, "*.parquet"
    ), _extract_name(spark, root_dir)
    for excluded_dir in skip:
        listing_df = listing_df.filter(
            ~F.col("path").startswith(files.qualify_path(spark, excluded_dir) + "/")
        )
    listing_df = checkpoint(
        listing_df.select(
            "path", extract_name, F.xxhash64(_stored_schema("path")).alias("schema")
        )
    )
    paths_by_schema_df = (
        listing_df.groupBy("schema")
        .agg(F.sort_array(F.collect_list("path")).alias("paths"))
        .sort("paths")
    )

    def read_group(schema_hash: int, paths: list[str]) -> ExtractGroup:
        df = spark.read.parquet(
            *map(files.escape_glob, paths), recursiveFileLookup=True
        )
        columns = alias_with_sanitised_names(
            {column: F.col(quoted(column)) for column in df.columns},
            beside=[EXTRACT_COLUMN],
        )
        names_df = (
            listing_df.filter(F.col("schema") == schema_hash)
            .select(EXTRACT_COLUMN)
            .distinct()
        )
        return ExtractGroup(names_df, df.select(extract_name, *columns))

    if groups := [read_group(*group) for group in paths_by_schema_df.collect()]:
        return groups
    raise FileNotFoundError(f"There are no Parquet files in {root_dir}.")


@F.arrow_udf(BinaryType())
def _stored_schema(paths: pa.Array) -> pa.Array:
    locations = map(task_files.locate, paths.to_pylist())
    schemas = (
        pq.read_schema(path, filesystem=filesystem) for filesystem, path in locations
    )
    return pa.array(
        [schema.serialize().to_pybytes() for schema in schemas], pa.binary()
    )


def _extract_name(spark: SparkSession, root_dir: str) -> Column:
    path = F.regexp_replace(
        files.relative_file_path(spark, root_dir), r"/part-[^/]*\z", ""
    )
    source_file = F.when(
        path.startswith(_PARTITION_PREFIX),
        F.try_url_decode(F.substr(path, F.lit(len(_PARTITION_PREFIX) + 1))),
    )
    return F.coalesce(source_file, path).alias(EXTRACT_COLUMN)
