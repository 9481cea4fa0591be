"""Ingest downloaded archives. Their geographic extent is not known in advance, so every archive is scanned."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.operators.columns import cast_to_layout
from gridreach.operators.joins import broadcast_if_small
from gridreach.plans.ingest.members import (
    MEMBER_KEY,
    RECORD_KEY,
    ArchiveMembers,
    build_manifest,
    unpacked_members,
)
from gridreach.regions import REGION_BOX, Box
from gridreach.schemas import MONTH
from gridreach.session import checkpoint
from gridreach.sources.archives import archive_versions, unpack
from gridreach.sources.datasets import load
from gridreach.storage.ledger import CommitLog
from gridreach.storage.workspace import Workspace

EXTRACTS = "extracts"
WAVES = "waves"
_OUTCOME_SCHEMA = "status string, members_stored bigint, rows_stored bigint"


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in every archive, with a status explaining why any archive or file cannot be ingested.

    A file's status is 'ok', 'not_csv' or 'no_coordinates'. An archive with any corruption gets a single 'unreadable'
    row, and one with no files gets an 'empty' row. If an archive contains duplicate paths, the last entry is used.
    """
    manifest = build_manifest(unpack(load(spark, data_dir, "signal_archives")))
    return manifest.select(*MEMBER_KEY, "status", "size_bytes", "records")


def archive_region_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX
) -> DataFrame:
    """Write archive records within a bounding box to Parquet, with their source archive, member and record number.

    Corrupt archives, members without coordinates and malformed records (stray quote or wrong field count) are skipped,
    and listed or counted in ``reports/passed_over``. Returns each written record's coordinates, month and number of
    populated fields.
    """
    archives = load(spark, data_dir, "signal_archives")
    with unpacked_members(archives, box) as members:
        extracts = store_extracts(members, Workspace(spark, out_dir))
    position_and_month = cast_to_layout(
        extracts, {"latitude": "double", "longitude": "double", MONTH: "string"}
    )
    return extracts.select(*RECORD_KEY, *position_and_month, "filled_fields")


def archive_ingest_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
    wave_gigabytes: float = 100.0
) -> DataFrame:
    """Ingest new and replaced archives in resumable batches and return each archive's outcome.

    Each batch covers about ``wave_gigabytes`` of archives, limiting the work lost in a crash, and at least two batches
    are planned. Every batch rereads progress from the commit log, and the job ends with a pass that finds nothing new.
    """
    archives = load(spark, data_dir, "signal_archives")
    commit_log = get_wave_commit_log(spark, Workspace(spark, out_dir).path(WAVES))
    versions = checkpoint(archive_versions(archives))
    pending_bytes = commit_log.due(versions).agg(F.sum("bytes")).first()[0] or 0
    num_batches = max(2, math.ceil(pending_bytes / (wave_gigabytes * 1e9)))
    for batch_index in range(num_batches + 1):
        ingest_wave(
            archives,
            versions.filter(F.pmod("archive_id", F.lit(num_batches)) <= batch_index),
            commit_log,
            box,
        )
    return commit_log.outcomes().drop("version", "batch")


def store_extracts(members: ArchiveMembers, workspace: Workspace) -> DataFrame:
    """Write the records within the bounding box and a report of skipped input."""
    workspace.report_rows("passed_over", members.passed_over())
    return workspace.write(EXTRACTS, members.extract())


def get_wave_commit_log(spark: SparkSession, log_dir: str) -> CommitLog:
    """Return the commit log of processed archives. Each batch has ``records``, ``column_types`` and ``passed_over``."""
    return CommitLog(spark, log_dir, "archive_id bigint", _OUTCOME_SCHEMA)


def ingest_wave(
    archives: DataFrame, versions: DataFrame, commit_log: CommitLog, box: Box
) -> None:
    """Ingest the pending archives in ``versions`` as one batch. Writes nothing if none are pending."""
    pending = checkpoint(commit_log.due(versions).select("archive_id", "version"))
    if pending.isEmpty():
        return
    batch = archives.join(broadcast_if_small(pending), "archive_id", "left_semi")
    with unpacked_members(batch, box) as members, commit_log.committing() as write:
        counts = (
            write("records", members.extract())
            .groupBy("archive_id")
            .agg(
                F.count_distinct("member").alias("members_stored"),
                F.count("*").alias("rows_stored"),
            )
        )
        write("column_types", members.column_types())
        write("passed_over", members.passed_over())
        outcomes = (
            members.archive_statuses().join(counts, "archive_id", "left").fillna(0)
        )
        write(CommitLog.PROGRESS, outcomes.join(pending, "archive_id"))
