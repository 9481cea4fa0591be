"""Ingest national survey files, which arrive as plain CSV, each with its own header.

A file is usable if its header is well formed, includes ``latitude`` and ``longitude``, and has no empty or duplicate
names (ignoring case). Its records are the subsequent lines that are well formed, match the header's field count and
are not repeated headers.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridreach.functions.csv_text import split_fields
from gridreach.functions.text import text_array
from gridreach.functions.values import (
    PLAIN_DECIMAL,
    decimal_value,
    matches,
    parse_value,
)
from gridreach.operators.columns import (
    with_columns_no_pushdown,
    alias_with_sanitised_names,
    empty_frame,
    quoted,
)
from gridreach.operators.combine import INFERRED_TYPES, union_relaxed
from gridreach.operators.csv_lines import (
    LINE_KEY,
    all_column_names,
    fields_by_name,
    header_names,
    split_by_header,
)
from gridreach.operators.joins import join_lookup
from gridreach.regions import VALID_LOCATION_BOX, REGION_BOX, Box
from gridreach.schemas import COORDINATES, SCANNER_FILE_SCHEMA, SUM_DECIMALS, to_ddl
from gridreach.session import checkpoint
from gridreach.sources.csv_files import CSV_GLOB, get_first_lines, number_lines
from gridreach.sources.datasets import load, resolve_dataset_path
from gridreach.sources.parquet_files import (
    EXTRACT_COLUMN,
    ExtractGroup,
    extract_folder,
    read_extracts,
)
from gridreach.storage import files
from gridreach.storage.ledger import CommitLog
from gridreach.storage.workspace import Workspace

EXTRACTS = "extracts"
TILE_COLUMNS = ["tile_lat", "tile_lon"]
_CONTROL_TOTALS_SCHEMA = (
    "file_name string, column_name string, position int, inferred_type string,"
    " row_count bigint, non_null bigint, distinct_values bigint, numeric_sum double"
)
_FILTERED_LINES_SCHEMA = "line_text string, file bigint"
# An integer with at most this many characters cannot overflow a bigint.
_SAFE_DIGITS = 18
_TILE_STORE_SCHEMA = to_ddl(
    {
        "file_name": "string",
        "line_no": "bigint",
        **SCANNER_FILE_SCHEMA,
        **dict.fromkeys(TILE_COLUMNS, "int"),
    }
)


def inferred_region_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
) -> DataFrame:
    """Filter CSV files to a bounding box and write each as a Parquet extract with its own inferred schema.

    Each column gets the narrowest of 'bigint', 'double' and 'string' that fits all its values in the file, including
    those outside the box. ``reports/files`` lists unusable files and each file's skipped line count. Returns control
    totals per extract and column, computed from the written output.
    """
    workspace = Workspace(spark, out_dir)
    lines = load(spark, data_dir, "national_lines")
    headers = _parse_headers(lines)
    lines = lines if "line_no" in lines.columns else number_lines(lines)
    usable_headers = headers.filter("usable")
    records = _records(lines, headers, list(COORDINATES))
    summaries = checkpoint(_summarize_columns(records))
    workspace.report_rows("files", _build_validation_report(lines, headers, summaries))
    with files.scratch_folder(spark) as scratch_dir:
        in_box = records.filter(
            box.contains(*map(decimal_value, fields_by_name(COORDINATES).values()))
        )
        with_file_ids = join_lookup(
            in_box, usable_headers.select("file_name", "file"), ["file_name"]
        )
        with_file_ids.select("line_text", "file").write.parquet(
            scratch_dir, partitionBy="file"
        )
        filtered_lines = spark.read.schema(_FILTERED_LINES_SCHEMA).parquet(scratch_dir)
        _write_extracts(
            filtered_lines,
            _with_inferred_types(usable_headers, summaries),
            workspace.path(EXTRACTS),
        )
    if usable_headers.isEmpty():
        return empty_frame(spark, StructType.fromDDL(_CONTROL_TOTALS_SCHEMA))
    return _compute_control_totals(read_extracts(spark, workspace.path(EXTRACTS)))


def national_tile_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
) -> DataFrame:
    """Load new and changed national files into a store partitioned by one-degree tile, and return counts per tile.

    Records with a field that does not match its declared type are dropped, and extra columns are kept as strings.
    Records with a lost GPS fix go to the null partition. ``in_region`` counts the stored records inside ``box``.
    ``reports/files`` lists unusable files and each file's dropped line count.
    """
    workspace = Workspace(spark, out_dir)
    store = TileStore(spark, workspace.path("tiles"))
    store.take_in(data_dir)
    workspace.report_rows("files", store.files())

    non_null_count = F.expr(
        " + ".join(f"count({name})" for name in SCANNER_FILE_SCHEMA)
    )
    by_file = (
        store.records()
        .groupBy(*TILE_COLUMNS, "file_name")
        .agg(F.count("*").alias("readings"), non_null_count.alias("filled"))
    )
    tile_counts = by_file.groupBy(*TILE_COLUMNS).agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("files"),
        F.sum("filled").alias("filled_fields"),
    )
    region_counts = (
        store.cut(box).groupBy(*TILE_COLUMNS).agg(F.count("*").alias("in_region"))
    )
    return tile_counts.join(region_counts, TILE_COLUMNS, "left").fillna(0, "in_region")


class TileStore:
    """Typed records partitioned by tile. Reloading a file replaces its existing rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._ledger = CommitLog(
            spark,
            path,
            "file_name string",
            "usable boolean, stored bigint, left_out bigint",
        )

    def take_in(self, data_dir: str) -> None:
        """Incrementally load new and changed national files. Unchanged raw files are not read."""
        lines = load(self._spark, data_dir, "national_lines", numbered=False)
        if "line_no" in lines.columns:
            versions = lines.groupBy("file_name").agg(
                F.bit_xor(F.xxhash64("line_no", "line_text")).alias("version")
            )
        else:
            folder = resolve_dataset_path(self._spark, data_dir, "national_lines")
            name = files.relative_file_path(self._spark, folder)
            version = files.file_version()
            versions = (
                files.list_files(self._spark, folder, CSV_GLOB)
                .select(name, version)
                .toDF("file_name", "version")
            )
        pending = checkpoint(self._ledger.due(versions))
        if file_names := [row.file_name for row in pending.collect()]:
            lines = lines.filter(F.col("file_name").isin(file_names))
            self._load(
                lines if "line_no" in lines.columns else number_lines(lines), pending
            )

    def files(self) -> DataFrame:
        """Return each processed file's ``usable`` flag and its ``stored`` and ``left_out`` data line counts."""
        return self._ledger.outcomes().drop("version", "batch")

    def records(self) -> DataFrame:
        """Return all stored records with their tile columns."""
        empty_df = empty_frame(self._spark, StructType.fromDDL(_TILE_STORE_SCHEMA))
        return union_relaxed(
            [empty_df, *self._ledger.current("records", where="stored > 0")]
        )

    def cut(self, box: Box) -> DataFrame:
        """Return the records inside a bounding box, using partition pruning to read only overlapping tiles."""
        partition_filter = F.col("tile_lat").between(
            math.floor(box.south), math.floor(box.north)
        )
        if box.west is not None:
            partition_filter &= F.col("tile_lon").between(
                math.floor(box.west), math.floor(box.east)
            )
        if not VALID_LOCATION_BOX.encloses(box):
            partition_filter |= F.col("tile_lat").isNull()
        return self.records().filter(partition_filter & box.contains())

    def _load(self, lines: DataFrame, versions: DataFrame) -> None:
        headers = _parse_headers(lines)
        names = list(
            dict.fromkeys(
                [*SCANNER_FILE_SCHEMA, *all_column_names(headers.filter("usable"))]
            )
        )
        raw_fields = fields_by_name(names)
        typed = {
            name: parse_value(text, SCANNER_FILE_SCHEMA.get(name, "string"))
            for name, text in raw_fields.items()
        }
        row = F.struct(
            *alias_with_sanitised_names(typed, beside=[*LINE_KEY, *TILE_COLUMNS])
        )
        numeric_columns = [
            name for name, dtype in SCANNER_FILE_SCHEMA.items() if dtype != "string"
        ]
        is_valid = reduce(
            operator.and_,
            (
                F.col("row")[name].isNotNull() | raw_fields[name].isNull()
                for name in numeric_columns
            ),
        )
        tile = {
            name: F.when(VALID_LOCATION_BOX.contains(), F.floor(axis).cast("int"))
            for name, axis in zip(TILE_COLUMNS, COORDINATES)
        }
        records = with_columns_no_pushdown(
            _records(lines, headers, names), {"row": row}
        ).filter(is_valid)

        with self._ledger.committing() as write:
            stored = write(
                "records",
                records.select(*LINE_KEY, "row.*").withColumns(tile),
                TILE_COLUMNS,
            )
            outcomes = (
                versions.join(
                    headers.select("file_name", "usable"), "file_name", "left"
                )
                .join(
                    lines.groupBy("file_name").agg(
                        F.expr("count_if(line_no > 1) AS lines")
                    ),
                    "file_name",
                )
                .join(
                    stored.groupBy("file_name").agg(F.count("*").alias("stored")),
                    "file_name",
                    "left",
                )
                .fillna({"usable": False, "stored": 0})
            )
            write(
                CommitLog.PROGRESS,
                outcomes.selectExpr("* EXCEPT (lines)", "lines - stored AS left_out"),
            )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's parsed ``header``, ``usable`` flag and numeric ``file`` ID."""
    headers = get_first_lines(lines).select(
        "file_name", header_names(F.col("line_text")).alias("header")
    )
    distinct_names = F.array_distinct(
        F.array_remove(F.transform("header", lambda name: F.lower(name)), "")
    )
    has_coordinates = (
        F.array_size(F.array_except(text_array(COORDINATES), "header")) == 0
    )
    usable = has_coordinates & (F.array_size(distinct_names) == F.array_size("header"))
    return checkpoint(
        headers.withColumns(
            {"usable": usable.eqNullSafe(True), "file": F.monotonically_increasing_id()}
        )
    )


def _records(
    lines: DataFrame, headers: DataFrame, column_names: list[str]
) -> DataFrame:
    """Split the records of usable files into fields, so that any of ``column_names`` can be selected."""
    usable_headers = headers.filter("usable").select(
        "file_name", "header", F.col("header").alias("names")
    )
    split_lines = split_by_header(
        lines.filter("line_no > 1"),
        "line_text",
        usable_headers,
        ["file_name"],
        column_names,
    )
    return split_lines.filter("complete AND fields != names")


def _infer_type_rank(field: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits the field."""
    is_bigint = ~field.contains(".") & (
        (F.octet_length(field) <= _SAFE_DIGITS) | field.try_cast("bigint").isNotNull()
    )
    return (
        F.when(field == "", INFERRED_TYPES.index("empty"))
        .when(~matches(field, PLAIN_DECIMAL), INFERRED_TYPES.index("string"))
        .when(is_bigint, INFERRED_TYPES.index("bigint"))
        .otherwise(INFERRED_TYPES.index("double"))
    )


def _summarize_columns(records: DataFrame) -> DataFrame:
    """Compute the highest type rank (``width``) and the number of ``records`` per file and column index (``place``)."""
    fields = records.selectExpr(
        "file_name", "posexplode_outer(fields) AS (place, field)"
    )
    max_type_rank = F.max(_infer_type_rank(F.col("field"))).alias("width")
    return fields.groupBy("file_name", "place").agg(
        max_type_rank, F.count("*").alias("records")
    )


def _build_validation_report(
    lines: DataFrame, headers: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return each file's ``usable`` flag and ``skipped_lines``, the number of data lines that are not valid records."""
    return (
        headers.join(
            lines.filter("line_no > 1").groupBy("file_name").count(),
            "file_name",
            "left",
        )
        .join(summaries.filter("place = 0"), "file_name", "left")
        .select(
            "file_name",
            "usable",
            (F.zeroifnull("count") - F.zeroifnull("records")).alias("skipped_lines"),
        )
    )


def _with_inferred_types(headers: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add a ``types`` array with each column's widest inferred type, defaulting to 'string' for empty columns."""
    type_ranks = (
        summaries.filter("width > 0")
        .groupBy("file_name")
        .agg(F.expr("map_from_entries(collect_list(struct(place, width))) AS widths"))
    )
    type_names = text_array(INFERRED_TYPES)
    types = F.transform(
        "header",
        lambda _, index: F.coalesce(
            type_names[F.col("widths")[index]], F.lit("string")
        ),
    )
    return headers.join(type_ranks, "file_name", "left").withColumn("types", types)


def _write_extracts(
    filtered_lines: DataFrame, file_schemas: DataFrame, folder: str
) -> None:
    """Publish one extract per file, batching files with the same schema into a single write."""
    spark = filtered_lines.sparkSession
    split_lines = with_columns_no_pushdown(
        filtered_lines, {"fields": split_fields(F.col("line_text"))}
    )
    schema_groups = file_schemas.groupBy("header", "types").agg(
        F.collect_list(F.struct("file", "file_name"))
    )
    with files.publishing(spark, folder) as staging:
        files.make_folder(spark, staging)
        for header, types, group_files in schema_groups.collect():
            typed = {
                name: F.expr(f"CAST(nullif(fields[{n}], '') AS {types[n]})")
                for n, name in enumerate(header)
            }
            group_lines = split_lines.filter(
                F.col("file").isin([entry.file for entry in group_files])
            )
            rows = group_lines.select(
                F.col("file").alias("_file"),
                *alias_with_sanitised_names(typed, beside=["_file"]),
            )
            rows.write.parquet(staging, "append", partitionBy="_file")
            for file_id, file_name in group_files:
                partition_path, target_path = (
                    f"{staging}/_file={file_id}",
                    f"{staging}/{extract_folder(file_name)}",
                )
                if files.exists(spark, partition_path):
                    files.move(spark, partition_path, target_path)
                else:
                    rows.drop("_file").limit(0).write.parquet(target_path)


def _compute_control_totals(groups: list[ExtractGroup]) -> DataFrame:
    def unpivot_values(df: DataFrame) -> DataFrame:
        # Adding zero normalises -0.0 to 0.0, so the two count as one distinct value.
        fields = df.drop(EXTRACT_COLUMN).dtypes
        string_exprs = (
            quoted(name) if dtype == "string" else f"string({quoted(name)} + 0)"
            for name, dtype in fields
        )
        return df.selectExpr(
            EXTRACT_COLUMN,
            f"posexplode(array({', '.join(string_exprs)})) AS (place, value)",
        )

    values = reduce(DataFrame.union, (unpivot_values(group.rows) for group in groups))
    counts = values.groupBy(*values.columns).count()
    totals = counts.groupBy(EXTRACT_COLUMN, (F.col("place") + 1).alias("position")).agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(IF(value IS NULL, 0, count)) AS non_null"),
        F.count("value").alias("distinct_values"),
        F.expr(
            f"round(sum(try_cast(value AS double) * count), {SUM_DECIMALS}) AS numeric_sum"
        ),
    )
    columns = reduce(DataFrame.union, (group.stored_types() for group in groups))
    return columns.join(totals, [EXTRACT_COLUMN, "position"], "left").select(
        F.col(EXTRACT_COLUMN).alias("file_name"),
        "column_name",
        "position",
        F.col("stored_type").alias("inferred_type"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "non_null", "distinct_values")
        ),
        F.expr("IF(stored_type = 'string', NULL, numeric_sum) AS numeric_sum"),
    )
