"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from gridreach.jobs import JOBS
from gridreach.operators import quantiles
from gridreach.operators.joins import BROADCAST_LIMIT_CONF
from gridreach.plans.signal import grid_analysis
from gridreach.schemas import OPERATORS
from gridreach.session import checkpoint, overridden, shuffle_partitions
from tests import made_up
from tests.support import assert_same_rows, get_query_plan, write_dataset


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_query_plan(JOBS[name](spark, sample_dir), "formatted")


@pytest.fixture
def uncrowded_dir(spark, tmp_path):
    """Write a sparse synthetic dataset: locations kilometres apart, each with a postcode and two readings."""
    locations = [
        (51 + north / 20, -3 + east / 10) for north in range(30) for east in range(30)
    ]
    readings = [
        {"latitude": y, "longitude": x, "rssi_top1_ee": rssi}
        for y, x in locations
        for rssi in (-70.0, -80.5)
    ]
    postcodes = [
        {"postcode": f"P{index}", "lat": y, "lon": x}
        for index, (y, x) in enumerate(locations)
    ]
    write_dataset(tmp_path, "postcode_points", made_up.POINTS_SCHEMA, postcodes)
    return write_dataset(tmp_path, "signal_readings", made_up.READINGS_SCHEMA, readings)


@pytest.fixture
def median_steps(monkeypatch):
    """Record the executed plan and result of each DataFrame that the quantile operators checkpoint."""

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        steps.append(
            (get_query_plan(df).partition("== Initial Plan ==")[0], checkpointed_df)
        )
        return checkpointed_df

    steps = []
    monkeypatch.setattr(quantiles, "checkpoint", checkpoint_spy)
    return steps


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", ["latitude_band_extract", "sample_one_percent"])
def test_bounding_box_filter_is_pushed_down_without_shuffle(plan, name):
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(latitude", plan(name))
    assert count_shuffles(plan(name)) == 0


def test_reprojection_avoids_python_udfs_and_prunes_columns(plan):
    plan_text = plan("national_grid_points")
    assert "Python" not in plan_text
    assert (
        "ReadSchema: struct<source_file:string,latitude:double,longitude:double,rnum:bigint>"
        in plan_text
    )


def test_readings_in_squares_uses_equi_join_regardless_of_grid_size(spark, plan):
    plan_text = plan("readings_in_squares")
    assert "BroadcastHashJoin" in plan_text
    assert (
        count_shuffles(plan_text),
        plan_text.count("ATAN2"),
        plan_text.count("read_outline"),
    ) == (0, 1, 1)
    with overridden(spark, BROADCAST_LIMIT_CONF, 0), overridden(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        assert "SortMergeJoin" in plan("readings_in_squares")


def test_release_comparison_reuses_deduplication_partitioning(plan):
    plan_text = plan("release_changes")
    assert "partial_max_by" in plan_text
    assert count_shuffles(plan_text) == 2


def test_handover_window_is_partitioned_by_file_and_block(plan):
    (window_spec,) = re.findall(
        r"lag\(.*windowspecdefinition\((.*?) ASC", plan("cell_handovers")
    )
    assert re.findall(r"(\w+)#", window_spec) == ["source_file", "block", "rnum"]


def test_zoom_levels_share_a_single_scan(plan, monkeypatch):
    def checkpoint_spy(df):
        plans.append(get_query_plan(df))
        return checkpoint(df)

    plans = []
    monkeypatch.setattr(quantiles, "checkpoint", checkpoint_spy)
    plans.append(plan("grid_zoom_levels"))
    assert "".join(plans).count("Scan parquet") == 1


def test_zoom_level_partition_sizes_are_bounded(spark, sample_dir, monkeypatch):
    def group_medians_spy(df, *args, **kwargs):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        assert shuffle_partitions(spark) >= len(partition_sizes)
        return quantiles.group_medians(df, *args, **kwargs)

    partition_sizes = []
    original_num_partitions = shuffle_partitions(spark)
    expected = JOBS["grid_zoom_levels"](spark, sample_dir).collect()
    monkeypatch.setattr(quantiles, "_VALUES_PER_TASK", 10_000, raising=False)
    monkeypatch.setattr(grid_analysis, "group_medians", group_medians_spy)
    assert_same_rows(JOBS["grid_zoom_levels"](spark, sample_dir), expected)
    assert max(partition_sizes) < 13_000
    assert shuffle_partitions(spark) == original_num_partitions


def test_fine_zoom_level_medians_are_computed_within_partitions(
    spark, uncrowded_dir, median_steps
):
    JOBS["grid_zoom_levels"](spark, uncrowded_dir)
    ((plan_text, checkpointed_df),) = [
        step for step in median_steps if "_value_0" in step[1].columns
    ]
    assert_same_rows(
        checkpointed_df.filter("_rows > 0").select("cell_size").distinct(),
        [(10_000,), (100_000,)],
    )
    assert len(re.findall(r"- Exchange ", plan_text)) == 2


def test_postcode_medians_skip_value_counts_and_scale_partitions_with_input(
    spark, uncrowded_dir, median_steps, monkeypatch
):
    monkeypatch.setattr(quantiles, "_VALUES_PER_TASK", 600)
    assert JOBS["nearest_postcode_signal"](spark, uncrowded_dir).count() == 900
    (checkpointed_df,) = [df for _, df in median_steps if "_value_0" in df.columns]
    assert checkpointed_df.filter("_rows > 0").isEmpty()
    readings_by_partition = (
        checkpointed_df.groupBy(F.spark_partition_id()).sum("readings").collect()
    )
    assert (
        max(readings for _, readings in readings_by_partition) * len(OPERATORS) <= 600
    )
