"""Tests for the tables, reports and exports that jobs write, and for their behaviour on reruns."""

import shutil
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridreach.jobs import JOBS
from gridreach.operators.columns import MissingColumnsError, cast_to_layout, exact_name
from gridreach.plans import refresh
from gridreach.plans.broadband.subsidy import STATUS_VIEW
from gridreach.plans.signal.grid_refresh import IncrementalMedianGrid
from gridreach.plans.signal.placement import load_squares
from gridreach.sinks.csv_export import read_csv_export
from gridreach.sinks.geojson import read_geojson
from gridreach.sources.datasets import load
from gridreach.spatial.squares import BOUNDS_COLUMNS
from gridreach.storage.catalog import TableExistsError
from tests import made_up
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    get_file_mtimes,
    create_dataframe,
    report,
    write_dataset,
)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, awkward_dir, workspace):
    """Return a function that runs a job on the edge-case data and writes to the test workspace."""
    return lambda name, **options: JOBS[name](
        spark, awkward_dir, workspace.root, **options
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        (
            "postcode_gigabit_2024",
            ["postcode_lookup", "postcode_summary", "premises_2024", "status_counts"],
        ),
        ("subsidy_postcode_export", ["authority_postcodes", "subsidy_premises"]),
        ("fixed_coverage_export", ["authority_postcodes", "fixed_coverage"]),
    ],
)
def test_csv_export_matches_job_result(spark, run, workspace, name, tables):
    result_df = run(name)
    assert not result_df.isEmpty()
    export_df = read_csv_export(spark, workspace.export_path)
    assert_same_rows(
        export_df.select(cast_to_layout(result_df, dict(result_df.dtypes))), result_df
    )
    assert workspace.database.table_names() == tables


def test_coverage_export_includes_extra_source_columns(spark, run, workspace):
    result_df = run("fixed_coverage_export")
    extra_columns = set(read_csv_export(spark, workspace.export_path).columns) - set(
        result_df.columns
    )
    assert extra_columns == {"Postcode_2", "extra.column", "line_no_2"}


def test_later_release_overwrites_earlier_export(
    spark, awkward_dir, run, workspace, out
):
    run("postcode_gigabit_2024")
    result_df = run("postcode_gigabit_2025")
    export_df = read_csv_export(spark, workspace.export_path, result_df.schema)
    assert_same_rows(export_df, spark.table("postcode_gigabit_2025"))
    assert report(out, "loaded") == {
        "release": "2025-01",
        "rows": load(spark, awkward_dir, "premises_2025").count(),
    }


def test_subsidy_view_is_ordered_by_district(spark, run):
    run("subsidy_postcode_export")
    districts = [
        row.local_authority_district or "" for row in spark.table(STATUS_VIEW).collect()
    ]
    assert districts == sorted(districts)


def test_grid_layer_is_stored_registered_and_exported(spark, run, workspace, out):
    run("grid_squares_decode")
    mtimes_before = get_file_mtimes(out / "tables" / "squares_st")
    layer_df = run("grid_median_signal")
    assert get_file_mtimes(out / "tables" / "squares_st") == mtimes_before
    assert {"easting", "northing", "nr_mode_top1_vf"} <= set(
        workspace.database.table("regional_readings").columns
    )
    export_df = read_geojson(
        spark, workspace.export_path, layer_df.drop(*BOUNDS_COLUMNS).schema
    ).drop("geometry_type", "ring")
    assert_same_rows(export_df, spark.table("grid_median_signal").drop(*BOUNDS_COLUMNS))


def test_point_table_keeps_all_columns_and_is_not_overwritten(
    spark, awkward_dir, run, workspace
):
    run("signal_point_table")
    readings_df = load(spark, awkward_dir, "signal_readings")
    assert workspace.database.table("signal_points").columns == [
        *readings_df.columns,
        "geom",
    ]
    with pytest.raises(TableExistsError):
        run("signal_point_table")


def test_pivot_table_has_one_column_per_status(run, workspace):
    statuses = run("status_pivot_dynamic").first().statuses
    assert [
        exact_name(field)
        for field in workspace.database.table("status_counts").schema[3:]
    ] == statuses


def test_cleaning_report_matches_audit_unreadable_counts(spark, awkward_dir, run, out):
    run("clean_signal_columns")
    audit_df = JOBS["cleaning_loss_audit"](spark, awkward_dir)
    assert report(out, "unreadable_values") == dict(
        audit_df.select("column_name", "unreadable_values").collect()
    )


def test_every_reading_is_accepted_or_quarantined_once(spark, awkward_dir, run, out):
    run("reading_quality_report")
    accepted_df = spark.read.parquet(f"{out}/validated/verdict=accepted")
    quarantined_df = spark.read.parquet(f"{out}/validated/verdict=quarantined")
    readings_df = load(spark, awkward_dir, "signal_readings")
    assert_same_rows(
        accepted_df.union(quarantined_df).select(readings_df.columns),
        readings_df.distinct(),
    )
    assert (
        accepted_df.filter("size(faults) > 0").isEmpty()
        and quarantined_df.filter("size(faults) = 0").isEmpty()
    )


@pytest.mark.parametrize(
    ("name", "dataset", "other_lines"),
    [
        ("declared_schema_rejects", "signal_lines", "typed"),
        ("coverage_union_by_name", "coverage_lines", "reports/skipped_lines"),
    ],
)
def test_every_data_line_is_routed_to_exactly_one_output(
    spark, awkward_dir, run, out, name, dataset, other_lines
):
    key_columns = ["file_name", "line_no"]
    output_keys_df = (
        run(name)
        .select(key_columns)
        .union(spark.read.parquet(str(out / other_lines)).select(key_columns))
    )
    assert_same_rows(
        output_keys_df,
        load(spark, awkward_dir, dataset).filter("line_no > 1").select(key_columns),
    )


def test_csv_extract_is_idempotent(spark, awkward_dir, run, out, tmp_path):
    extract_df = run("wide_box_csv_extract")
    assert report(out, "left_out") == {
        "faulty_lines": JOBS["declared_schema_rejects"](spark, awkward_dir).count()
    }
    shutil.copytree(out / "export", tmp_path / "again" / "signal_lines")
    assert_same_rows(
        JOBS["wide_box_csv_extract"](spark, str(tmp_path / "again")), extract_df
    )


def test_each_authority_gets_a_partition_with_all_columns(spark, awkward_dir, run, out):
    row_counts = [
        row.readings for row in run("authority_box_split").collect() if row.readings
    ]
    extracts = [
        pq.read_table(partition_dir)
        for partition_dir in (out / "authorities").glob("cauthnm=*")
    ]
    assert sorted(extract.num_rows for extract in extracts) == sorted(row_counts)
    assert (
        extracts[0].column_names == load(spark, awkward_dir, "signal_readings").columns
    )


def test_authority_lookup_uses_separate_source_and_target_databases(
    spark, awkward_dir, workspace, tmp_path
):
    paths = {
        name: f"{awkward_dir}/{name}.parquet"
        for name in ("postcode_directory", "districts")
    }
    source_db = workspace.child("theirs").attach(paths)
    for _ in range(2):
        result_df = JOBS["authority_postcode_lookup"](
            spark, str(tmp_path), workspace.root, source_database=source_db.name
        )
        assert_matches_definition(result_df, "authority_postcode_lookup", awkward_dir)
    assert workspace.database.table_names() == ["authority_postcodes"]


@pytest.mark.parametrize(
    "name", ["catalog_inventory", "incremental_grid_refresh", "stream_delivery_windows"]
)
def test_rerun_into_same_directory_is_idempotent(awkward_dir, run, name):
    run(name)
    assert_matches_definition(run(name), name, awkward_dir)


def test_incremental_batch_reads_and_rewrites_only_affected_data(
    spark, sample_dir, workspace, out
):
    def make_batch(year, *readings):
        rows = [
            {"latitude": latitude, "longitude": -2.5879, "rssi_top1_3uk": rssi}
            for latitude, rssi in readings
        ]
        return grid.placed(
            create_dataframe(spark, made_up.READINGS_SCHEMA, rows).withColumn(
                "delivered_at", F.lit(datetime(year, 6, 1))
            )
        )

    grid = IncrementalMedianGrid(workspace, load_squares(spark, sample_dir, "ST"))
    grid.apply(
        1, make_batch(2021, (51.4545, -60.0), (51.4635, -90.0), (51.6545, -80.0))
    )
    # Corrupt the distant square's counts so that the next batch fails if it reads that partition.
    (unaffected_counts_file,) = (out / "square_counts/batch=1/block=17_9").glob(
        "*.parquet"
    )
    unaffected_counts_file.write_text("made-up damage")
    grid.apply(2, make_batch(2022, (51.4545, -70.0), (51.4545, -71.0)))
    medians_df = grid.medians.read().select(
        "plan_no", "readings", "last_batch", "rssi_top1_3uk"
    )
    assert_same_rows(
        medians_df,
        [
            ("ST5972", 3, 2022, -70.0),
            ("ST5974", 1, 2021, -90.0),
            ("ST5995", 1, 2021, -80.0),
        ],
    )
    assert pq.read_table(out / "square_medians/changes/batch=2")[
        "plan_no"
    ].to_pylist() == ["ST5972"]


def test_refresh_resumes_after_failure_and_skips_completed_exports(
    awkward_dir, run, out, monkeypatch
):
    def subsidy_postcode_export(*args):
        raise OSError("made-up failure")

    patched_publications = [
        (
            replace(publication, job=subsidy_postcode_export)
            if publication.name == "subsidy_postcode_export"
            else publication
        )
        for publication in refresh.PUBLICATIONS
    ]
    with monkeypatch.context() as patcher, pytest.raises(
        OSError, match="made-up failure"
    ):
        patcher.setattr(refresh, "PUBLICATIONS", patched_publications)
        run("refresh_all_exports")
    assert len(list(out.glob("*/export"))) == 4
    mtimes_before = get_file_mtimes(out)

    assert_matches_definition(
        run("refresh_all_exports"), "refresh_all_exports", awkward_dir
    )
    assert get_file_mtimes(out) == mtimes_before | get_file_mtimes(
        out / "subsidy_postcode_export"
    )


def test_refresh_validates_all_inputs_before_writing(spark, awkward_dir, tmp_path, out):
    shutil.copytree(awkward_dir, tmp_path / "data")
    data_dir = write_dataset(tmp_path / "data", "subsidy_premises", "uprn bigint", [])
    with pytest.raises(MissingColumnsError, match="subsidy_premises.*lot_name"):
        refresh.refresh_all_exports(spark, data_dir, str(out))
    assert not out.exists()
