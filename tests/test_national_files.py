"""Tests for ingesting national CSV files with unknown schemas and combining extracts. The files are synthetic."""

import csv
import math
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridreach.plans.ingest.drift import (
    combine_drifting_members,
    parquet_folder_combine,
)
from gridreach.plans.ingest.national import (
    TileStore,
    inferred_region_extracts,
    national_tile_store,
)
from gridreach.regions import REGION_BOX, Box
from gridreach.schemas import SCANNER_FILE_SCHEMA
from tests import made_up
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_file_mtimes,
    collect_sorted_rows,
    write_dataset,
)

FILES = {
    "north/a + b.csv": [
        "\N{BYTE ORDER MARK}latitude,longitude,rnum,hour_ref,note",
        "51.5,-2.5,1,7,",
        '"51.27","-3.021","01",-0,""',
        '51.9,-2.252,3,," a,""b"" "',
        "55.5,1.5,4,2.5,far",
        "0,0,5,1,lost",
        'latitude,"longitude",rnum,hour_ref,note',
        '51.5,-2.5,x,x,"after"quote',
        "51.5,-2.5",
        "",
    ],
    "b.csv": [
        "note,longitude,latitude,rnum",
        "0.00001,-2.6,51.6,2147483648",
        "2,-2.6,51.6,9",
    ],
    "far.csv": ["latitude,longitude,only_here", "57.2,-4.1,1"],
    "legend.csv": ["field,meaning", "a,b"],
    "twice.csv": ["latitude,longitude,Latitude", "51.5,-2.5,1"],
    "unnamed.csv": ["latitude,longitude,", "51.5,-2.5,1"],
}


def write_input_files(
    data_dir: Path, input_format: str, files: dict[str, list[str]]
) -> str:
    if input_format == "table":
        lines = [
            line
            for name, raw_lines in files.items()
            for line in made_up.make_numbered_lines(name, raw_lines)
        ]
        return write_dataset(data_dir, "national_lines", made_up.LINES_SCHEMA, lines)
    for name, lines in files.items():
        (path := data_dir / "national_lines" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(data_dir)


@pytest.mark.parametrize("form", ["table", "files"])
def test_each_usable_file_is_extracted_with_its_inferred_schema(spark, tmp_path, form):
    totals_df = inferred_region_extracts(
        spark, write_input_files(tmp_path, form, FILES), str(tmp_path / "out")
    )
    expected = [
        ("north/a + b.csv", "latitude", 1, "double", 3, 3, 3, 154.67),
        ("north/a + b.csv", "longitude", 2, "double", 3, 3, 3, -7.773),
        ("north/a + b.csv", "rnum", 3, "bigint", 3, 3, 2, 5.0),
        ("north/a + b.csv", "hour_ref", 4, "double", 3, 2, 2, 7.0),
        ("north/a + b.csv", "note", 5, "string", 3, 1, 1, None),
        ("b.csv", "note", 1, "double", 2, 2, 2, 2.00001),
        ("b.csv", "longitude", 2, "double", 2, 2, 1, -5.2),
        ("b.csv", "latitude", 3, "double", 2, 2, 1, 103.2),
        ("b.csv", "rnum", 4, "bigint", 2, 2, 2, 2147483657.0),
        ("far.csv", "latitude", 1, "double", 0, 0, 0, None),
        ("far.csv", "longitude", 2, "double", 0, 0, 0, None),
        ("far.csv", "only_here", 3, "bigint", 0, 0, 0, None),
    ]
    assert_same_rows(totals_df, expected)
    unusable_files = [
        (name, False, 1) for name in ("legend.csv", "twice.csv", "unnamed.csv")
    ]
    usable_files = [
        ("north/a + b.csv", True, 4),
        ("b.csv", True, 0),
        ("far.csv", True, 0),
    ]
    assert_same_rows(
        pq.read_table(tmp_path / "out/reports/files"), usable_files + unusable_files
    )


def test_lines_are_parsed_and_filtered_without_python_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "mapInArrow",
        lambda *_: pytest.fail("Lines were sent to Python."),
    )
    lines = [
        "latitude,longitude,fits,overflows,padded",
        "51.5,-2.5,1,1,1",
        f"0,0,{-(2**63)},{2**63}, 1",
    ]
    totals_df = inferred_region_extracts(
        spark, write_input_files(tmp_path, "table", {"a.csv": lines})
    ).filter("position > 2")
    expected = [
        ("fits", "bigint", 1),
        ("overflows", "double", 1),
        ("padded", "string", 1),
    ]
    assert_same_rows(
        totals_df.select("column_name", "inferred_type", "row_count"), expected
    )


def test_extracts_combine_losslessly_and_rerun_ingests_only_new_extracts(
    spark, tmp_path
):
    write_dataset(
        tmp_path, "first", "rssi bigint, sinr double", [(-70, 0.00001), (-70, math.nan)]
    )
    write_dataset(tmp_path, "empty", "rssi string, unseen int", [])
    parquet_folder_combine(spark, str(tmp_path), str(tmp_path))
    write_dataset(
        tmp_path / "second",
        "part-0",
        "sinr string, rssi double, `a.b` int",
        [("n.a.", -71.5, None)],
    )
    write_dataset(
        tmp_path / "second",
        "part-1",
        "sinr string, rssi double, `a.b` int",
        [("-2.50", None, None)],
    )
    expected = [
        ("first.parquet", "rssi", "bigint", "double", 2, 2, -140.0),
        ("first.parquet", "sinr", "double", "string", 2, 2, 0.00001),
        ("first.parquet", "a.b", "absent", "int", 2, 0, None),
        ("second", "rssi", "double", "double", 2, 1, -71.5),
        ("second", "sinr", "string", "string", 2, 2, -2.5),
        ("second", "a.b", "int", "int", 2, 0, None),
    ]
    assert_same_rows(
        parquet_folder_combine(spark, str(tmp_path), str(tmp_path)), expected
    )
    assert set(pq.read_table(tmp_path / "combined")["sinr"].to_pylist()) == {
        "0.00001",
        "NaN",
        "n.a.",
        "-2.50",
    }
    assert collect_sorted_rows(pq.read_table(tmp_path / "reports/empty_extracts")) == [
        ("empty.parquet",)
    ]

    totals_df = combine_drifting_members(
        spark, "unused", str(tmp_path), extracts_dir=str(tmp_path)
    )
    assert_same_rows(
        totals_df.select("column_name", "non_null"),
        [("rssi", 3), ("sinr", 4), ("a.b", 0)],
    )


@pytest.mark.parametrize("form", ["table", "files"])
def test_tile_store_ingests_new_and_changed_files_and_prunes_partitions(
    spark, tmp_path, form
):
    output_dir = tmp_path / "out"
    initial_files = {"b.csv": ["latitude,longitude", "60,1", "51.5,-2.5"]}
    national_tile_store(
        spark, write_input_files(tmp_path, form, initial_files), str(output_dir)
    )
    expected = [
        (51, -3, 3, 2, 10, 3),
        (51, -4, 1, 1, 4, 1),
        (57, -5, 1, 1, 2, 0),
        (None, None, 1, 1, 4, 0),
    ]
    assert_same_rows(
        national_tile_store(
            spark, write_input_files(tmp_path, form, FILES), str(output_dir)
        ),
        expected,
    )
    store = TileStore(spark, str(output_dir / "tiles"))
    mtimes_before = get_file_mtimes(output_dir / "tiles")
    store.take_in(str(tmp_path))
    assert get_file_mtimes(output_dir / "tiles") == mtimes_before

    assert {("north/a + b.csv", True, 4, 5), ("twice.csv", False, 0, 1)} <= set(
        collect_sorted_rows(store.files())
    )
    assert_same_rows(store.cut(Box(-1, 1)).select("line_no", "note"), [(6, "lost")])
    # Corrupt a tile outside the bounding box so that the query fails unless that partition is pruned.
    (pruned_tile_file,) = output_dir.glob("tiles/*/records/tile_lat=57/*/*.parquet")
    pruned_tile_file.write_text("made-up damage")
    assert_same_rows(
        store.cut(REGION_BOX).select("note"), [(None,), (None,), (' a,"b" ',), ("2",)]
    )


def test_nothing_is_stored_without_usable_files(spark, tmp_path):
    data_dir = write_input_files(tmp_path, "table", {"legend.csv": FILES["legend.csv"]})
    assert (
        inferred_region_extracts(spark, data_dir).collect()
        == national_tile_store(spark, data_dir).collect()
        == []
    )


def test_sample_tile_counts_match_python_reference(spark, sample_dir):
    def parse_fields(line):
        try:
            return next(
                csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")], strict=True)
            )
        except csv.Error:
            return []

    def is_valid_field(name, text):
        if (
            not text
            or (data_type := SCANNER_FILE_SCHEMA.get(name, "string")) == "string"
        ):
            return True
        return (
            re.fullmatch(r"-?\d+(\.\d+)?" if data_type == "double" else r"-?\d+", text)
            and abs(float(text)) < 2**31
        )

    tile_counts = Counter()
    files = connect_duckdb(sample_dir).sql(
        "SELECT list(line_text ORDER BY line_no) FROM national_lines GROUP BY file_name"
    )
    for header, *rows in (
        map(parse_fields, raw_lines) for (raw_lines,) in files.fetchall()
    ):
        for record in (
            dict(zip(header, row))
            for row in rows
            if len(row) == len(header) and "latitude" in header
        ):
            if all(is_valid_field(*field) for field in record.items()):
                lat, lon = (
                    float(record[axis] or "nan") for axis in ("latitude", "longitude")
                )
                tile_counts[
                    (
                        (lat // 1, lon // 1)
                        if 49 <= lat <= 61 and -9 <= lon <= 2
                        else (None, None)
                    )
                ] += 1
    result_df = national_tile_store(spark, sample_dir).select(
        "tile_lat", "tile_lon", "readings"
    )
    assert_same_rows(result_df, [(*tile, count) for tile, count in tile_counts.items()])
