"""Tests that a rerun into the same output directory processes new data and matches a fresh run."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridreach.jobs import JOBS
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    get_file_mtimes,
    write_dataset,
)

INCREMENTAL_JOB_INPUTS = {
    "incremental_grid_refresh": "signal_readings",
    "stream_dedup_readings": "signal_readings",
    "stream_delivery_windows": "signal_readings",
    "stream_square_signal": "signal_readings",
    "stream_region_ingest": "signal_lines",
    "stream_postcode_gigabit": "premises_2025",
}


@pytest.fixture
def data(awkward_dir, tmp_path) -> Path:
    """Copy the edge-case data, excluding the tables that are loaded incrementally."""
    return shutil.copytree(
        awkward_dir,
        tmp_path / "data",
        ignore=lambda *_: [f"{t}.parquet" for t in INCREMENTAL_JOB_INPUTS.values()],
    )


@pytest.mark.parametrize(
    "name", ["incremental_grid_refresh", "stream_delivery_windows"]
)
def test_rerun_on_rewritten_source_ingests_only_new_rows_and_rejects_deletions(
    spark, awkward_dir, data, workspace, name
):
    readings = pq.read_table(f"{awkward_dir}/signal_readings.parquet")
    for snapshot in (readings[300:], readings):
        pq.write_table(snapshot, data / "signal_readings.parquet")
        result_df = JOBS[name](spark, str(data), workspace.root)
    assert_matches_definition(result_df, name, awkward_dir)
    pq.write_table(readings[300:], data / "signal_readings.parquet")
    with pytest.raises(ValueError, match="lost or changed rows"):
        JOBS[name](spark, str(data), workspace.root)


def test_failed_upsert_rerun_preserves_merged_table(
    spark, awkward_dir, data, workspace, tmp_path
):
    merged_rows = (
        JOBS["premises_release_upsert"](spark, awkward_dir, workspace.root)
        .select("uprn", "active")
        .collect()
    )
    mtimes_before = get_file_mtimes(tmp_path / "out")
    with pytest.raises(ValueError, match="lacks the columns"):
        JOBS["premises_release_upsert"](
            spark,
            write_dataset(data, "premises_2025", "uprn bigint", []),
            workspace.root,
        )
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    assert_same_rows(
        workspace.database.table("premises").select("uprn", "active"), merged_rows
    )
