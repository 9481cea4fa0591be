"""Append-only streaming jobs: regional ingestion and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridreach.operators.csv_lines import validate_lines, faulty_lines, good_rows
from gridreach.operators.readings import deduplicate_readings
from gridreach.plans.ingest.scanner_files import is_line_in_box
from gridreach.regions import REGION_BOX, Box
from gridreach.schemas import (
    READING_KEY,
    READINGS_TABLE_SCHEMA,
    SCANNER_FILE_SCHEMA,
    to_ddl,
)
from gridreach.sources.csv_files import number_lines
from gridreach.storage.batches import BatchFolder
from gridreach.storage.workspace import Workspace
from gridreach.streaming.arrivals import run_incremental_job

_RANGES_SCHEMA = "source_file string, low bigint, high bigint"


class RegionIngest:
    """Appends each micro-batch's valid rows within a bounding box to a table, and quarantines invalid lines."""

    def __init__(self, workspace: Workspace, box: Box = REGION_BOX) -> None:
        self._box = box
        self._rows = BatchFolder(workspace.spark, workspace.path("regional_rows"))
        self._quarantine = BatchFolder(workspace.spark, workspace.path("quarantine"))

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Create the writer for a stream of scanner lines."""
        return lines.writeStream.foreachBatch(self.apply)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        validated = validate_lines(
            lines if "line_no" in lines.columns else number_lines(lines),
            SCANNER_FILE_SCHEMA,
        )
        self._quarantine.append(batch_id, faulty_lines(validated, SCANNER_FILE_SCHEMA))
        self._rows.append(
            batch_id,
            good_rows(validated.filter(is_line_in_box(self._box)), SCANNER_FILE_SCHEMA),
        )

    def table(self) -> DataFrame:
        """Return all rows stored so far."""
        schema = StructType.fromDDL(
            to_ddl({"file_name": "string", "line_no": "bigint", **SCANNER_FILE_SCHEMA})
        )
        return self._rows.read(schema).drop("batch")


class ReadingDeduplicator:
    """Appends each reading exactly once, no matter how late its duplicates arrive.

    No watermark could bound a state store here, so readings are deduplicated against the target table. An index of
    sample number ranges per batch and source file limits the lookup to earlier batches with overlapping ranges.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._readings = BatchFolder(workspace.spark, workspace.path("readings"))
        self._ranges = BatchFolder(workspace.spark, workspace.path("ranges"))

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        """Create the writer for a stream of readings."""
        return readings.writeStream.foreachBatch(self.apply)

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        ranges = readings.groupBy("source_file").agg(
            F.min("rnum").alias("low"), F.max("rnum").alias("high")
        )
        self._ranges.append(batch_id, ranges)
        deduped = deduplicate_readings(readings)
        if overlapping_ids := self._batches_overlapping(batch_id):
            existing_keys = self._readings.read(
                readings.select(*READING_KEY).schema
            ).filter(F.col("batch").isin(overlapping_ids))
            deduped = (
                deduped.join(existing_keys, list(READING_KEY), "left")
                .filter(F.col("batch").isNull())
                .select(readings.columns)
            )
        self._readings.append(batch_id, deduped)

    def table(self) -> DataFrame:
        """Return all readings stored so far."""
        return self._readings.read(
            StructType.fromDDL(to_ddl(READINGS_TABLE_SCHEMA))
        ).drop("batch")

    def _batches_overlapping(self, batch_id: int) -> list[int]:
        ranges = self._ranges.read(StructType.fromDDL(_RANGES_SCHEMA))
        incoming = ranges.filter(F.col("batch") == batch_id).selectExpr(
            "source_file", "low AS new_low", "high AS new_high"
        )
        candidates = ranges.filter(F.col("batch") < batch_id).join(
            incoming, "source_file"
        )
        return (
            candidates.filter("low <= new_high AND new_low <= high")
            .agg(F.collect_set("batch"))
            .first()[0]
        )


def stream_region_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
) -> DataFrame:
    """Incrementally ingest scanner CSV files, keeping rows within a bounding box and quarantining invalid lines.

    Returns all rows stored so far, each with its file name and line number.
    """
    workspace = Workspace(spark, out_dir)
    job = RegionIngest(workspace, box)
    run_incremental_job(data_dir, "signal_lines", job.writer, workspace)
    return job.table()


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store incoming readings.

    The deduplication key is the source file and sample number. Returns all readings stored so far.
    """
    workspace = Workspace(spark, out_dir)
    job = ReadingDeduplicator(workspace)
    run_incremental_job(data_dir, "signal_readings", job.writer, workspace)
    return job.table()
