"""Tests for reading raw source data. The files and database settings are synthetic."""

import csv
import shutil
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from gridreach.jobs import JOBS
from gridreach.operators.columns import MissingColumnsError
from gridreach.operators.premises import get_latest_rows
from gridreach.schemas import (
    RELEASE_2024,
    RELEASE_2025,
    SCANNER_FILE_SCHEMA,
    SUBSIDY_FILE_SCHEMA,
)
from gridreach.session import overridden
from gridreach.sources.csv_files import read_csv, read_csv_by_name, read_lines
from gridreach.sources.datasets import load
from gridreach.sources.jdbc import JdbcTable
from tests import made_up
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    connect_duckdb,
    get_query_plan,
    report,
)


@pytest.fixture(scope="module")
def table_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Copy the sample data, replacing empty strings in the 2025 release with null to match how CSV reads them."""
    directory = tmp_path_factory.mktemp("tables")
    for table_path in Path(sample_dir).glob("*.parquet"):
        shutil.copyfile(table_path, directory / table_path.name)
    release_df = load(spark, sample_dir, "premises_2025").replace("", None)
    pq.write_table(release_df.toArrow(), directory / "premises_2025.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def raw_dir(table_dir, tmp_path_factory) -> str:
    """Write the `table_dir` data in its raw source format: directories of CSV files plus Parquet lookup tables."""
    directory = tmp_path_factory.mktemp("raw")
    conn = connect_duckdb(table_dir)

    def prepare_path(dataset: str, file_name: str) -> Path:
        (directory / dataset / file_name).parent.mkdir(parents=True, exist_ok=True)
        return directory / dataset / file_name

    for dataset in ("signal_lines", "coverage_lines"):
        lines_by_file = conn.sql(
            f"SELECT file_name, list(line_text ORDER BY line_no) FROM {dataset} GROUP BY ALL"
        )
        for file_name, lines in lines_by_file.fetchall():
            prepare_path(dataset, file_name).write_text(
                "".join(f"{line}\n" for line in lines), "utf-8"
            )
    schemas = {
        "signal_readings": SCANNER_FILE_SCHEMA,
        "premises_2025": RELEASE_2025.layout,
        "subsidy_premises": SUBSIDY_FILE_SCHEMA,
    }
    for dataset, schema in schemas.items():
        for index, (name,) in enumerate(
            conn.sql(f"SELECT DISTINCT source_file FROM {dataset}").fetchall()
        ):
            columns = (
                reversed(schema)
                if dataset == "subsidy_premises" and index % 2
                else schema
            )
            rows = conn.sql(
                f"SELECT {', '.join(columns)} FROM {dataset} WHERE source_file = ?",
                params=[name],
            )
            rows.write_csv(str(prepare_path(dataset, name)))
    for lookup in ("postcode_points", "postcode_directory", "districts", "grid_1km"):
        shutil.copyfile(
            f"{table_dir}/{lookup}.parquet", directory / f"{lookup}.parquet"
        )
    return str(directory)


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    lines = [str(line_no) * (line_no % 5) for line_no in range(1, 3001)]
    (tmp_path / "a b+c%20").mkdir()
    (tmp_path / "a b+c%20" / "large.CSV").write_text("\r\n".join([*lines, ""]))
    (tmp_path / "small.csv").write_text("only")
    (tmp_path / "ignored.txt").write_text("not a CSV file")
    expected = [
        ("a b+c%20/large.CSV", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    with overridden(spark, "spark.sql.files.maxPartitionBytes", 2000):
        lines_df = read_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 10
        assert_same_rows(lines_df, [*expected, ("small.csv", 1, "only")])
        assert_same_rows(
            lines_df.filter("line_text = '1001'"),
            [("a b+c%20/large.CSV", 1001, "1001")],
        )


def test_read_lines_fails_if_splits_change_between_passes(spark, tmp_path):
    (tmp_path / "a.csv").write_text("line\n" * 1000)
    lines_df = read_lines(spark, str(tmp_path / "a.csv"))
    assert lines_df.first() == ("a.csv", 1, "line")
    with overridden(spark, "spark.sql.files.maxPartitionBytes", 500), pytest.raises(
        Exception, match="splits changed"
    ):
        lines_df.collect()


@pytest.mark.parametrize(
    "text", ["b,a\n1,2\n", "a,b\n1,junk\n"], ids=["other header", "bad value"]
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_files_with_different_headers_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('UPRN,Lot\n1,"x, y"\n')
    (tmp_path / "b [2].csv").write_text("extra,uprn\nz,2\n")
    result_df = read_csv_by_name(
        spark, str(tmp_path), {"uprn": "bigint", "lot": "string", "absent": "double"}
    )
    expected = [(1, "x, y", None, None, "a.csv"), (2, None, None, "z", "b [2].csv")]
    assert_same_rows(
        result_df.select("uprn", "lot", "absent", "extra", "source_file"), expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_spanning_splits_are_read_in_parallel(
    spark, tmp_path, line_end
):
    rng = Random(1)
    values = [
        "".join(rng.choices('ab,"\n\r ', k=rng.choice([1, 5, 20, 400])))
        for _ in range(600)
    ]
    rows = [
        *zip(map(str, range(300)), values[:300], values[300:]),
        ("300", "no quotes\n" * 300, "end"),
    ]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "x", "y"), *rows[:100], (), *rows[100:]]
        )
        file.write('301,5" pipe,"two\nlines"')
    with overridden(spark, "spark.sql.files.maxPartitionBytes", 1000):
        result_df = read_csv_by_name(spark, str(tmp_path / "a.csv"), {})
        assert result_df.rdd.getNumPartitions() > 50
        assert_same_rows(
            result_df.drop("source_file"), [*rows, ("301", '5" pipe', "two\nlines")]
        )


@pytest.mark.parametrize(
    ("record", "message"),
    [
        ("1,2,3", "is unlike its header"),
        ('1,"open', "is unlike"),
        ("x,2", "has no bigint as a"),
    ],
)
def test_malformed_record_raises_with_file_and_line_number(
    spark, tmp_path, record, message
):
    (tmp_path / "f.csv").write_text(f"a,b\n1,2\n{record}\n1,2\n")
    with pytest.raises(Exception, match=f"Line 3 of f.csv {message}"):
        read_csv_by_name(spark, str(tmp_path), {"a": "bigint"}).collect()


def test_release_load_accepts_reordered_and_extra_columns(spark, awkward_dir, tmp_path):
    conn, expected = connect_duckdb(awkward_dir), {}
    for release in (RELEASE_2024, RELEASE_2025):
        columns = ", ".join(reversed(list(release.layout)[:-1]))
        ordered_rows = conn.sql(
            f"SELECT {columns}, 'kept' AS further FROM {release.dataset} ORDER BY row_no"
        )
        ordered_rows.write_csv(str(tmp_path / f"{release.dataset}.csv"))
        expected[release.label] = load(spark, awkward_dir, release.dataset).replace(
            "", None
        )

    loaded_df = JOBS["release_csv_load"](spark, str(tmp_path), str(tmp_path / "out"))
    for label, df in expected.items():
        release_columns = [
            "final_coverage_date" if name.endswith("_date") else name
            for name in df.columns[:-1]
        ]
        assert_same_rows(
            loaded_df.filter(loaded_df.release == label).select(release_columns),
            df.drop("row_no"),
        )
    assert report(tmp_path / "out", "loaded") == {
        label: df.count() for label, df in expected.items()
    }

    csv_df = load(spark, str(tmp_path), RELEASE_2024.dataset)
    assert csv_df.first().further == "kept"
    assert_same_rows(
        *(
            get_latest_rows(df, "postcode").drop("row_no")
            for df in (csv_df, expected["2024-09"])
        )
    )


def test_release_load_rejects_file_missing_required_column(spark, tmp_path):
    (tmp_path / "premises_2024").mkdir()
    (tmp_path / "premises_2024" / "whole.csv").write_text(",".join(RELEASE_2024.layout))
    (tmp_path / "premises_2024" / "short.csv").write_text(
        ",".join(RELEASE_2024.layout).replace("bduk_hubs,", "")
    )
    with pytest.raises(
        MissingColumnsError, match=r"short.csv lacks the columns \['bduk_hubs'\]"
    ):
        JOBS["release_csv_load"](spark, str(tmp_path))


def test_scanner_validation_uses_one_scan_and_treats_only_first_line_as_header(
    spark, tmp_path
):
    lines = [made_up.make_scanner_line(rnum=rnum) for rnum in range(200)]
    (tmp_path / "signal_lines").mkdir()
    for name, content in {
        "a.csv": [*lines, "", "faulty"],
        "b.csv": ["header"],
        "c.csv": ["header", lines[1]],
    }.items():
        (tmp_path / "signal_lines" / name).write_text("\n".join(content))
    with overridden(spark, "spark.sql.files.maxPartitionBytes", 2000):
        counts_df = JOBS["declared_schema_box_count"](spark, str(tmp_path))
        assert get_query_plan(counts_df).count("Scan") == 1
        assert_same_rows(
            counts_df, [("a.csv", 199, 2, 199), ("b.csv", 0, 0, 0), ("c.csv", 1, 0, 1)]
        )
        extract_df = JOBS["wide_box_csv_extract"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_same_rows(extract_df.select("rnum"), zip([1, *range(1, 200)]))
    assert report(tmp_path / "out", "left_out") == {"faulty_lines": 2}


def test_region_extract_reports_malformed_line_count_in_bounding_box(spark, tmp_path):
    (tmp_path / "signal_lines.csv").write_text(
        f"header\n{made_up.make_scanner_line()},extra\n"
    )
    assert JOBS["csv_region_extract"](
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()
    assert report(tmp_path / "out", "left_out") == {"faulty_lines_in_box": 1}


def test_load_fails_if_both_raw_files_and_parquet_table_exist(spark, tmp_path):
    for name in ("signal_lines", "signal_lines.parquet"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError, match="signal_lines is both"):
        load(spark, str(tmp_path), "signal_lines")


def test_missing_dataset_error_includes_dataset_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="districts"):
        load(spark, str(tmp_path), "districts")


@pytest.mark.parametrize(
    ("name", "dataset"),
    [("postcode_point_lookup", "postcode_points"), ("grid_squares_decode", "grid_1km")],
)
def test_lookup_is_loaded_over_jdbc_with_caller_settings(
    spark, awkward_dir, tmp_path, name, dataset
):
    source = JdbcTable(
        "jdbc:example://maps.invalid/gis",
        "maps.table",
        {"password": "made-up"},
        ["a < 5", "a >= 5"],
    )
    with patch.object(
        DataFrameReader,
        "jdbc",
        autospec=True,
        return_value=load(spark, awkward_dir, dataset),
    ) as mock_jdbc:
        result_df = JOBS[name](spark, str(tmp_path), source=source)
    assert mock_jdbc.call_args.args[1:] == (source.url, "maps.table")
    assert mock_jdbc.call_args.kwargs == {
        "predicates": ["a < 5", "a >= 5"],
        "properties": {"password": "made-up"},
    }
    assert "made-up" not in repr(source)
    assert_matches_definition(result_df, name, awkward_dir)
