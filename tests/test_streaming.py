"""Tests for streaming jobs with late data, corrections, crashes and restarts. All rows are synthetic."""

import math
import os
from datetime import UTC, date, datetime

import pytest

from gridreach.jobs import JOBS
from gridreach.schemas import STATUS, WHITE_STATUS
from gridreach.streaming.arrivals import run_until_caught_up
from gridreach.streaming.ingest import ReadingDeduplicator
from gridreach.streaming.live_gigabit import PostcodeGigabit
from gridreach.streaming.monitors import weekly_deliveries
from tests import made_up
from tests.support import assert_same_rows, create_dataframe, write_dataset


@pytest.fixture
def deliver(spark, workspace, tmp_path):
    """Return a helper that writes one file to the landing directory and resumes a job from its checkpoint to ingest it."""

    def land_and_run(job_class, schema, rows):
        landing_dir = write_dataset(
            tmp_path / "landing",
            f"file_{len(list(tmp_path.glob('landing/*')))}",
            schema,
            rows,
        )
        job = job_class(workspace)
        run_until_caught_up(
            job.writer(spark.readStream.schema(schema).parquet(landing_dir)), workspace
        )
        return job.table()

    return land_and_run


def test_deduplication_drops_late_duplicates_and_keeps_late_new_records(deliver):
    batches = [
        [("a", 1), ("a", 9), ("a", 9)],
        [("b", 1)],
        [],
        [("a", 20)],
        [("a", 9), ("a", 5), ("b", 1), ("c", 1)],
    ]
    for keys in batches:
        rows = [{"source_file": file, "rnum": rnum} for file, rnum in keys]
        result_df = deliver(ReadingDeduplicator, made_up.READINGS_SCHEMA, rows)
    assert_same_rows(
        result_df.select("source_file", "rnum"),
        {key for keys in batches for key in keys},
    )


def test_corrections_reassign_premises_and_stale_rows_are_ignored(deliver):
    schema = f"uprn bigint, row_no bigint, postcode string, {STATUS} string, current_gigabit boolean"
    result_df = deliver(
        PostcodeGigabit,
        schema,
        [(1, 5, "A", WHITE_STATUS, False), (2, 6, "B", None, None)],
    )
    assert_same_rows(result_df, [("A", 1, 1, 0, 0.0), ("B", 1, 0, 0, math.nan)])
    result_df = deliver(
        PostcodeGigabit,
        schema,
        [(1, 9, "B", None, True), (2, 2, "stale", WHITE_STATUS, True)],
    )
    assert_same_rows(result_df, [("B", 2, 0, 1, 100.0)])
    duplicate_row = (1, 9, "B", None, True)
    null_postcode_row = (2, 10, None, None, None)
    new_row = (3, 1, "A", WHITE_STATUS, True)
    result_df = deliver(
        PostcodeGigabit, schema, [duplicate_row, null_postcode_row, new_row]
    )
    assert_same_rows(result_df, [("A", 1, 1, 1, 100.0), ("B", 1, 0, 1, 100.0)])


def test_each_run_ingests_new_files_regardless_of_modification_time(
    spark, workspace, tmp_path
):
    (tmp_path / "signal_lines").mkdir()
    for file_no, year in [(1, 2023), (2, 2020)]:
        path = tmp_path / "signal_lines" / f"{file_no}.csv"
        mtime = datetime(year, 1, 1, tzinfo=UTC).timestamp()
        lines = [
            "header",
            made_up.make_scanner_line(rnum=file_no),
            made_up.make_scanner_line(latitude=55),
            "cut,short",
        ]
        path.write_text("\n".join(lines))
        os.utime(path, (mtime, mtime))
        result_df = JOBS["stream_region_ingest"](spark, str(tmp_path), workspace.root)
    assert_same_rows(
        result_df.select("file_name", "line_no", "rnum"),
        [("1.csv", 2, 1), ("2.csv", 2, 2)],
    )
    quarantine_df = spark.read.parquet(workspace.path("quarantine")).select(
        "batch", "file_name", "line_no", "reason"
    )
    assert_same_rows(
        quarantine_df, [(0, "1.csv", 4, "field_count"), (1, "2.csv", 4, "field_count")]
    )


def test_weeks_start_on_monday_in_utc_and_lateness_starts_on_day_91(spark):
    timestamps = [
        datetime(2022, 5, 1, 23, 59, 59, tzinfo=UTC),
        *(datetime(2022, 5, day, tzinfo=UTC) for day in (2, 3)),
    ]
    readings_df = create_dataframe(
        spark,
        made_up.READINGS_SCHEMA,
        [{"delivered_at": ts, "month_year": "2022-02-01"} for ts in timestamps],
    )
    assert_same_rows(
        weekly_deliveries(readings_df),
        [(date(2022, 4, 25), 1, 0, 0, 0), (date(2022, 5, 2), 2, 0, 0, 1)],
    )
