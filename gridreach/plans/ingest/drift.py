"""Jobs that report and reconcile schema drift in scanner files, whose columns and types vary between campaigns."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from gridreach.functions.text import text_array
from gridreach.functions.values import parse_measure
from gridreach.operators.columns import exact_name, quoted
from gridreach.operators.combine import union_relaxed
from gridreach.operators.profile import column_totals
from gridreach.plans.ingest.archives import WAVES, store_extracts, get_wave_commit_log
from gridreach.plans.ingest.members import (
    MEMBER_KEY,
    RECORD_METADATA_COLUMNS,
    merge_column_types,
    unpacked_members,
)
from gridreach.regions import EMPTY_BOX, REGION_BOX, Box
from gridreach.schemas import SUM_DECIMALS
from gridreach.session import checkpoint
from gridreach.sources.datasets import load
from gridreach.sources.parquet_files import EXTRACT_COLUMN, ExtractGroup, read_extracts
from gridreach.storage.workspace import Workspace

COMBINED = "combined"


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inferred schemas of all archive members, flagging columns that are missing or change type.

    Returns one row per member and column name, with its header position and the narrowest type that fits all its
    values ('bigint', 'double' or 'string'). The type is 'empty' if it has no values and 'absent' if it is missing.
    """
    with unpacked_members(
        load(spark, data_dir, "signal_archives"), EMPTY_BOX
    ) as members:
        exploded_names = F.explode(text_array(members.column_names)).alias(
            "column_name"
        )
        schemas = checkpoint(
            members.ingested.select(*MEMBER_KEY, exploded_names)
            .join(members.column_types(), [*MEMBER_KEY, "column_name"], "left")
            .fillna("absent", "inferred_type")
        )
    # Safe to broadcast: there is one row per column name, and the column count has already been validated.
    drift_flags = schemas.groupBy("column_name").agg(
        F.expr("array_size(collect_set(nullif(inferred_type, 'empty'))) > 1 AS drifts")
    )
    return schemas.join(F.broadcast(drift_flags), "column_name").select(
        *schemas.columns, "drifts"
    )


def combine_drifting_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
    extracts_dir: str | None = None,
) -> DataFrame:
    """Union all members' regional records into one table with a merged schema, and return per-column control totals.

    A column that is a string in any member is widened to string, so no value is lost before cleaning. If
    ``extracts_dir`` is set, the job reads the Parquet extracts or resumable ingest output there instead of archives.
    """
    workspace = Workspace(spark, out_dir)
    if extracts_dir is None:
        combined = combine_archives(
            load(spark, data_dir, "signal_archives"), workspace, box
        )
    else:
        combined, _ = combine_extracts(extracts_dir, workspace)
    data_df = combined.drop(
        EXTRACT_COLUMN,
        *(
            RECORD_METADATA_COLUMNS
            if set(RECORD_METADATA_COLUMNS) <= set(combined.columns)
            else ()
        ),
    )
    return column_totals(data_df).withColumnRenamed("column_type", "combined_type")


def parquet_folder_combine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine a folder of Parquet extracts into one table and compare their stored schemas.

    ``data_dir`` holds either the extracts or the resumable ingest output. Returns one row per non-empty extract and
    combined column, with its ``stored_type`` (or 'absent') and ``combined_type``. The row count, non-null count and
    sum of valid numeric values are computed from the combined table.
    """
    combined, stored_types = combine_extracts(data_dir, Workspace(spark, out_dir))
    fields = combined.drop(EXTRACT_COLUMN).schema
    stats_exprs = [
        F.struct(
            F.lit(exact_name(field)).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("combined_type"),
            F.count("*").alias("row_count"),
            F.count(quoted(field.name)).alias("non_null"),
            F.round(F.sum(f"_valid_{index}"), SUM_DECIMALS).alias("valid_sum"),
        )
        for index, field in enumerate(fields)
    ]
    numeric_columns = {
        f"_valid_{index}": (
            parse_measure(combined, field.name)
            if isinstance(field.dataType, NumericType | StringType)
            else F.lit(None).cast("double")
        )
        for index, field in enumerate(fields)
    }
    extract_stats = (
        combined.withColumns(numeric_columns)
        .groupBy(EXTRACT_COLUMN)
        .agg(F.array(*stats_exprs).alias("figures"))
    )
    return (
        extract_stats.select(EXTRACT_COLUMN, F.inline("figures"))
        .join(stored_types, [EXTRACT_COLUMN, "column_name"], "left")
        .fillna("absent", "stored_type")
        .withColumnRenamed(EXTRACT_COLUMN, "file_name")
        .select(
            "file_name",
            "column_name",
            "stored_type",
            "combined_type",
            "row_count",
            "non_null",
            "valid_sum",
        )
    )


def combine_archives(archives: DataFrame, workspace: Workspace, box: Box) -> DataFrame:
    """Write the regional extracts, then write and return the combined table.

    The extracts preserve the raw strings, so no data is lost if a column's merged type is string.
    """
    with unpacked_members(archives, box) as members:
        extracts = store_extracts(members, workspace)
        types = merge_column_types(members.column_types())
    return workspace.write(COMBINED, union_relaxed([extracts], types))


def combine_extracts(folder: str, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Publish the extracts under ``folder`` as one table. Return it with the ``stored_type`` of each extract column.

    Empty extracts do not affect the merged schema and are listed in ``reports/empty_extracts``. The workspace may be
    ``folder`` or one of its subfolders, because the output paths are excluded from the input.
    """
    output_paths = [workspace.path(COMBINED), workspace.path("reports")]
    groups = _read_ingested_waves(workspace.spark, folder) or read_extracts(
        workspace.spark, folder, skip=output_paths
    )
    empty_extracts = (
        group.names.subtract(group.rows.select(EXTRACT_COLUMN)) for group in groups
    )
    workspace.report_rows("empty_extracts", reduce(DataFrame.union, empty_extracts))
    groups_to_merge = [group for group in groups if not group.rows.isEmpty()] or groups
    combined = workspace.write(
        COMBINED, union_relaxed([group.rows for group in groups_to_merge])
    )
    return (
        combined,
        reduce(
            DataFrame.union, (group.stored_types() for group in groups_to_merge)
        ).distinct(),
    )


def _read_ingested_waves(spark: SparkSession, folder: str) -> list[ExtractGroup]:
    """Read any resumable ingest output in ``folder`` with its merged types, treating each member as an extract."""
    for commit_log in (
        get_wave_commit_log(spark, path) for path in (folder, f"{folder}/{WAVES}")
    ):
        if commit_log.exists():
            columns = reduce(DataFrame.union, commit_log.current("column_types"))
            name = F.concat_ws("/", *MEMBER_KEY)
            rows = union_relaxed(
                commit_log.current("records"), merge_column_types(columns)
            )
            return [
                ExtractGroup(
                    columns.select(name.alias(EXTRACT_COLUMN)).distinct(),
                    rows.withColumn(EXTRACT_COLUMN, name),
                )
            ]
    return []
