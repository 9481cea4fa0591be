"""Parse scanner CSV files by position using the declared 49-column schema. Malformed lines never fail a job."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gridreach.functions.csv_text import (
    fits_layout,
    fits_layout_in_bulk,
    extract_leading_number,
    may_start_between,
    parse_record,
)
from gridreach.operators.csv_lines import validate_lines, faulty_lines, good_rows
from gridreach.regions import REGION_BOX, WIDE_BOX, Box
from gridreach.schemas import SCANNER_FILE_SCHEMA
from gridreach.sinks.csv_export import read_csv_export, write_csv
from gridreach.sources.datasets import load, resolve_dataset_path
from gridreach.storage import files
from gridreach.storage.workspace import Workspace


def declared_schema_box_count(
    spark: SparkSession, data_dir: str, *, box: Box = WIDE_BOX
) -> DataFrame:
    """Count each file's valid lines, rejected lines, and valid lines strictly inside a bounding box.

    A line is valid if it has no unclosed quotes and each of its 49 fields is empty or matches the declared type.
    """
    conditions = {"good_rows": "good", "rejected_rows": "NOT good", "in_box": "inside"}
    line_counts = _count_lines(
        spark, data_dir, is_line_in_box(box, edges=False), keep_inside=False
    )
    sums = (
        F.expr(f"sum(IF({condition}, lines, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    return line_counts.groupBy("file_name").agg(*sums)


def declared_schema_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid lines to a typed table and quarantine the rest with a reason. Returns the quarantined lines.

    The reason is the first failed check, in this order: 'blank', 'open_quote', 'field_count', 'bad_value'.
    """
    workspace = Workspace(spark, out_dir)
    validated = validate_lines(
        load(spark, data_dir, "signal_lines"), SCANNER_FILE_SCHEMA
    )
    workspace.write("typed", good_rows(validated, SCANNER_FILE_SCHEMA))
    return workspace.write("quarantine", faulty_lines(validated, SCANNER_FILE_SCHEMA))


def wide_box_csv_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = WIDE_BOX,
) -> DataFrame:
    """Export the valid lines inside a bounding box as CSV, then read back and return the export.

    The export is itself a valid scanner file. The malformed line count is written to ``reports/left_out.json``.
    """
    workspace = Workspace(spark, out_dir)
    reject_metrics = Observation()
    line_counts = _count_lines(spark, data_dir, is_line_in_box(box), keep_inside=True)
    observed = line_counts.observe(
        reject_metrics, F.expr("coalesce(sum(IF(good, 0, lines)), 0) AS faulty_lines")
    )
    extract = (
        observed.filter("inside AND lines > 0").select(_parse_line()).select("row.*")
    )
    write_csv(extract, workspace.export_path)
    workspace.report("left_out", reject_metrics.get)
    return read_csv_export(
        spark, workspace.export_path, extract.schema, multiline=False
    )


def csv_region_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
) -> DataFrame:
    """Write the valid lines inside a bounding box as typed Parquet. This is the fastest option for very large files.

    Files are scanned once, and a line is validated and parsed only if its first two fields fall inside the box. This
    also filters out headers and other non-data lines. ``reports/left_out.json`` counts the lines inside the box that
    do not match the schema. Use ``inferred_region_extracts`` for files with a different schema.
    """
    workspace = Workspace(spark, out_dir)
    reject_metrics = Observation()
    in_box = load(spark, data_dir, "signal_lines", numbered=False).filter(
        is_line_in_box(box)
    )
    validated = in_box.select(
        "file_name",
        "line_text",
        fits_layout(F.col("line_text"), SCANNER_FILE_SCHEMA).alias("good"),
    )
    observed = validated.observe(
        reject_metrics, F.count_if(~F.col("good")).alias("faulty_lines_in_box")
    )
    typed = (
        observed.filter("good")
        .select("file_name", _parse_line())
        .select("file_name", "row.*")
    )
    stored = workspace.write("regional_rows", typed)
    workspace.report("left_out", reject_metrics.get)
    return stored


def is_line_in_box(box: Box, *, edges: bool = True) -> Column:
    """Check whether a valid line is inside a bounding box. Only the two leading coordinate fields need parsing."""
    text = F.col("line_text")
    in_box = box.contains(
        latitude=extract_leading_number(text, 0),
        longitude=extract_leading_number(text, 1),
        edges=edges,
    )
    return may_start_between(text, box.south, box.north) & in_box


def _parse_line() -> Column:
    return parse_record(F.col("line_text"), SCANNER_FILE_SCHEMA).alias("row")


def _count_lines(
    spark: SparkSession, data_dir: str, in_box: Column, *, keep_inside: bool
) -> DataFrame:
    """Compute partial counts of non-header ``lines``, flagged as ``good`` and ``inside``, in a single pass.

    With ``keep_inside``, each valid line in the box keeps its own row and ``line_text``. Raw files have no line
    numbers, so lines are counted per input split and the header is subtracted from the group that contains the first
    line of the first split.
    """
    lines = load(spark, data_dir, "signal_lines", numbered=False)
    validated = lines.withColumn(
        "good", fits_layout_in_bulk(F.col("line_text"), SCANNER_FILE_SCHEMA)
    )
    validated = validated.withColumn("inside", F.col("good") & in_box)
    if "line_no" in lines.columns:
        return validated.withColumn("lines", (F.col("line_no") > 1).cast("long"))
    line_keys = [
        F.expr(f"IF(inside, {name}, NULL) AS {alias}")
        for name, alias in (("id", "kept"), ("line_text",) * 2)
    ]
    is_header = (F.col("split") == 0) & (
        F.col("first") == F.min("first").over(Window.partitionBy("uri", "split"))
    )
    return (
        validated.withColumn("id", F.monotonically_increasing_id())
        .groupBy("uri", "split", "good", "inside", *(line_keys if keep_inside else ()))
        .agg(F.count("*").alias("lines"), F.min("id").alias("first"))
        .withColumn("lines", F.col("lines") - is_header.cast("long"))
        .withColumn(
            "file_name",
            files.relative_file_path(
                spark, resolve_dataset_path(spark, data_dir, "signal_lines"), "uri"
            ),
        )
    )
