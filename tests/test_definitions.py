"""Test that every job with an exact result matches its SQL definition."""

import shutil
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from gridreach.definitions import list_jobs_with_sql
from gridreach.jobs import JOBS
from gridreach.operators.joins import BROADCAST_LIMIT_CONF
from gridreach.session import overridden
from tests import made_up
from tests.support import assert_matches_definition, write_dataset

# Disable lookup broadcasts on the edge-case data so that joins use the same code path as they do at scale.
BROADCAST_LIMITS = {"sample_dir": 64 * 1024**2, "awkward_dir": 0}
SPATIALLY_PARTITIONED_JOBS = ["grid_zoom_levels", "nearest_postcode_signal"]


@pytest.fixture(scope="module", params=BROADCAST_LIMITS)
def comparisons(request, spark) -> dict[str, Future]:
    """Return a comparison future per selected job. Jobs run concurrently because each alone leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }

    def compare(name: str) -> None:
        assert_matches_definition(JOBS[name](spark, data_dir), name, data_dir)

    with overridden(
        spark, BROADCAST_LIMIT_CONF, BROADCAST_LIMITS[request.param]
    ), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize("name", list_jobs_with_sql())
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SPATIALLY_PARTITIONED_JOBS)
def test_medians_match_when_skewed_partitions_exceed_task_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("gridreach.operators.quantiles._VALUES_PER_TASK", 1_000)
    assert_matches_definition(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", SPATIALLY_PARTITIONED_JOBS)
def test_empty_readings_produce_no_medians(spark, awkward_dir, tmp_path, name):
    data_dir = write_dataset(
        shutil.copytree(awkward_dir, tmp_path / "data"),
        "signal_readings",
        made_up.READINGS_SCHEMA,
        [],
    )
    assert_matches_definition(JOBS[name](spark, data_dir), name, data_dir)
