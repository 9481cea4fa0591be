"""Validation, column types and record extraction for the CSV members of zip archives."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridreach.functions.values import decimal_value
from gridreach.operators.columns import (
    alias_with_sanitised_names,
    sanitise_column_names,
)
from gridreach.operators.combine import common_type
from gridreach.operators.csv_lines import (
    all_column_names,
    fields_by_name,
    split_by_header,
)
from gridreach.regions import Box
from gridreach.schemas import COORDINATES, ColumnTypes
from gridreach.session import checkpoint
from gridreach.sources.archives import unpack
from gridreach.storage import files

MEMBER_KEY = ["archive_id", "member"]
RECORD_KEY = [*MEMBER_KEY, "record_no"]
# Metadata columns that precede the source columns in an extract.
RECORD_METADATA_COLUMNS = [*RECORD_KEY, "filled_fields"]

# Small row groups let many tasks parse what one task decompressed. Dictionary encoding is disabled so that
# repeated lines also split across row groups.
_STAGING_OPTIONS = {
    "parquet.block.size": 4 * 1024**2,
    "parquet.enable.dictionary": "false",
}


def build_manifest(unpacked: DataFrame) -> DataFrame:
    """Return one row per member with its ``status`` and ``header``, or one row for an unreadable or empty archive."""
    error = F.min("error").over(Window.partitionBy("archive_id"))
    entries = unpacked.filter(F.col("record_no").isNull()).withColumn("error", error)
    member_columns = ("member", "size_bytes", "records", "skipped", "header", "types")
    member_exprs = [
        f"IF(error IS NULL, {name}, NULL) AS {name}" for name in member_columns
    ]
    has_coordinates = (
        F.array_size(F.array_except(F.lit(list(COORDINATES)), "header")) == 0
    )
    status = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(F.col("member").isNull(), "empty")
        .when(F.col("records").isNull(), "not_csv")
        .when(has_coordinates, "ok")
        .otherwise("no_coordinates")
    )
    distinct_entries = entries.selectExpr(
        "archive_id", "error", *member_exprs
    ).distinct()
    return distinct_entries.select(
        *MEMBER_KEY, status.alias("status"), *member_columns[1:], "error"
    )


def merge_column_types(column_types: DataFrame) -> ColumnTypes:
    """Return each column's widest ``inferred_type`` across all members, keyed by its sanitised name in an extract."""
    types = dict(
        column_types.groupBy("column_name")
        .agg(F.collect_set("inferred_type"))
        .collect()
    )
    return {
        sanitised: common_type(types[name])
        for name, sanitised in sanitise_column_names(
            types, beside=RECORD_METADATA_COLUMNS
        ).items()
    }


class ArchiveMembers:
    """Members of unpacked archives. Only those with both coordinate columns in fully readable archives are ingested."""

    def __init__(self, unpacked: DataFrame, box: Box) -> None:
        self.manifest = checkpoint(build_manifest(unpacked))
        self.ingested = self.manifest.filter(F.col("status") == "ok")
        self.column_names = all_column_names(self.ingested)
        self._records = unpacked.filter(F.col("record_no").isNotNull()).select(
            *RECORD_KEY, "text"
        )
        self._box = box

    def extract(self) -> DataFrame:
        """Return the records inside the bounding box as raw strings, with the union of all members' columns."""
        names = self.column_names or list(COORDINATES)
        headers = self.ingested.select(*MEMBER_KEY, "header")
        records = split_by_header(self._records, "text", headers, MEMBER_KEY, names)
        fields = fields_by_name(names)
        in_box = F.col("complete") & self._box.contains(
            *(decimal_value(fields[name]) for name in COORDINATES)
        )
        # The lambda also disables whole-stage codegen here; the generated code would be too large to JIT-compile.
        non_empty_count = F.array_size(
            F.filter("fields", lambda field: field != "")
        ).alias("filled_fields")
        return records.filter(in_box).select(
            *RECORD_KEY,
            non_empty_count,
            *alias_with_sanitised_names(fields, beside=RECORD_METADATA_COLUMNS),
        )

    def column_types(self) -> DataFrame:
        """Return the ``position`` and ``inferred_type`` of each member's columns, based on all of its records."""
        return (
            self.ingested.withColumn(
                "column_name", F.explode(F.array_distinct("header"))
            )
            .withColumn("position", F.expr("int(array_position(header, column_name))"))
            .selectExpr(
                *MEMBER_KEY,
                "column_name",
                "position",
                "types[position - 1] AS inferred_type",
            )
        )

    def passed_over(self) -> DataFrame:
        """Return the archives and members that were not ingested, plus members with ``skipped`` malformed records."""
        issues = self.manifest.filter("status != 'ok' OR skipped > 0").select(
            *MEMBER_KEY, "status", "skipped", "error"
        )
        return issues.unionByName(
            self.archive_statuses().filter("status = 'no_csv'"),
            allowMissingColumns=True,
        )

    def archive_statuses(self) -> DataFrame:
        """Return each archive's ``status``: 'unreadable', 'no_csv' or 'done'."""
        status = (
            F.when(F.count("error") > 0, "unreadable")
            .when(F.count("records") == 0, "no_csv")
            .otherwise("done")
        )
        return self.manifest.groupBy("archive_id").agg(status.alias("status"))


@contextmanager
def unpacked_members(archives: DataFrame, box: Box) -> Iterator[ArchiveMembers]:
    """Decompress archives once and stage the records for ``box``. Results must be saved before the context exits."""
    spark = archives.sparkSession
    rows = unpack(archives, box)
    with files.scratch_folder(spark) as staging_dir:
        rows.write.options(**_STAGING_OPTIONS).parquet(staging_dir)
        yield ArchiveMembers(spark.read.schema(rows.schema).parquet(staging_dir), box)
