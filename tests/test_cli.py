"""Test the command-line interface."""

import json

import pytest

from gridreach import cli
from gridreach.jobs import JOBS
from gridreach.regions import REGION_DISTRICTS, Box
from gridreach.sources.jdbc import JdbcTable
from tests.support import assert_matches_definition


def parse_args(*argv):
    return cli.build_parser().parse_args(map(str, argv))


def test_every_job_has_help(capsys):
    for argv in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            parse_args(*argv, "--help")
        assert exc_info.value.code == 0
        assert capsys.readouterr().out.startswith(" ".join(["usage: gridreach", *argv]))


def test_options_use_job_parameter_types_and_defaults(tmp_path):
    assert parse_args("sample_one_percent", "data", "--box", "51,52,-3,-1").box == Box(
        51, 52, -3, -1
    )
    assert parse_args("grid_zoom_levels", "data", "--sizes", 50, 500).sizes == [50, 500]
    # Dummy JDBC connection settings.
    (tmp_path / "maps.json").write_text(
        json.dumps({"url": "jdbc:example://maps.invalid", "table": "postcodes"})
    )
    args = parse_args(
        "postcode_point_lookup", "data", "--source", tmp_path / "maps.json"
    )
    assert args.source == JdbcTable("jdbc:example://maps.invalid", "postcodes")
    assert args.districts == REGION_DISTRICTS


def test_writes_result_as_parquet(spark, awkward_dir, tmp_path):
    cli.run(
        spark,
        parse_args(
            "rows_in_millions", awkward_dir, "--to-parquet", tmp_path / "counts"
        ),
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "counts")), "rows_in_millions", awkward_dir
    )


def test_does_not_overwrite_existing_directory(spark, awkward_dir, tmp_path):
    with pytest.raises(FileExistsError):
        cli.run(
            spark, parse_args("rows_in_millions", awkward_dir, "--to-csv", tmp_path)
        )


def test_csv_output_serializes_array_columns_as_json(spark, awkward_dir, tmp_path):
    cli.run(
        spark,
        parse_args(
            "lookup_disagreements", awkward_dir, "--to-csv", tmp_path / "problems"
        ),
    )
    saved_df = spark.read.csv(str(tmp_path / "problems"), header=True, escape='"')
    assert ["only_points"] in [json.loads(row.problems) for row in saved_df.collect()]


def test_prints_query_plan_and_result_preview(spark, awkward_dir, capsys):
    cli.run(
        spark,
        parse_args(
            "top_white_postcodes",
            awkward_dir,
            "--places",
            1,
            "--explain",
            "--glimpse",
            2,
        ),
    )
    stdout = capsys.readouterr().out
    assert (
        "Physical Plan" in stdout
        and "white_premises: long" in stdout
        and "RECORD 1" in stdout
    )


def test_missing_dataset_exits_with_error_message(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="signal_readings is not in"):
        cli.main(["rows_in_millions", str(tmp_path)])
