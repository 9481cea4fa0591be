"""Round-trip tests for exports, using this library and independent readers. The edge-case strings are synthetic."""

import csv
import json
import math
from datetime import date

from gridreach.definitions import get_sql_definition
from gridreach.plans.signal.grid_layer import grid_geojson_export, grid_median_signal
from gridreach.sinks.csv_export import read_csv_export, write_csv
from gridreach.spatial.national_grid import to_national_grid
from tests.support import assert_same_rows, connect_duckdb, create_dataframe


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rreturn",
        " padded ",
        "\\",
        '\\"',
        "#",
        "é",
        "",
        None,
    ]
    numbers = [0.00001, 1e12, math.nan, None] * 3
    df = create_dataframe(
        spark,
        "text string, number double, day date",
        zip(texts, numbers, [date(2025, 1, 31), None] * 6),
    )
    write_csv(df.coalesce(1), str(tmp_path / "export"))
    assert_same_rows(read_csv_export(spark, str(tmp_path / "export"), df.schema), df)

    with next((tmp_path / "export").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as csv_file:
        header, *records = csv.reader(csv_file, strict=True)
    assert header == df.columns
    assert [record[0] for record in records] == [text or "" for text in texts]
    assert [record[1] for record in records[:4]] == [
        "0.00001",
        "1000000000000.0",
        "NaN",
        "",
    ]


def test_geojson_features_contain_layer_properties_and_square_corners(
    spark, sample_dir, tmp_path
):
    features_df = grid_geojson_export(spark, sample_dir, str(tmp_path))
    expected_layer = (
        connect_duckdb(sample_dir)
        .sql(get_sql_definition("grid_median_signal"))
        .to_arrow_table()
    )
    property_names = expected_layer.column_names[:-4]
    assert_same_rows(
        features_df.select(property_names), expected_layer.select(property_names)
    )

    corners_df = features_df.join(
        spark.createDataFrame(expected_layer), "plan_no"
    ).selectExpr(
        """stack(4, sw_lon, sw_lat, xmin, ymin, se_lon, se_lat, xmax, ymin,
                    ne_lon, ne_lat, xmax, ymax, nw_lon, nw_lat, xmin, ymax) AS (longitude, latitude, x, y)"""
    )
    assert (
        to_national_grid(corners_df)
        .selectExpr("max(hypot(easting - x, northing - y))")
        .first()[0]
        < 0.01
    )
    assert (
        corners_df.distinct().count() == corners_df.select("x", "y").distinct().count()
    )

    lines = [
        line
        for part in (tmp_path / "export").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert len(lines) == expected_layer.num_rows
    for feature in map(json.loads, lines):
        (ring,) = feature["geometry"]["coordinates"]
        assert (feature["type"], feature["geometry"]["type"]) == ("Feature", "Polygon")
        assert list(feature["properties"]) == property_names
        assert len(ring) == 5 and ring[0] == ring[-1]


def test_map_layer_export_includes_square_polygons_and_crs(
    spark, awkward_dir, tmp_path
):
    layer_df = grid_median_signal(spark, awkward_dir, str(tmp_path))
    lines = [
        line
        for part in (tmp_path / "export").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    features = list(map(json.loads, lines))
    assert {feature["crs"]["properties"]["name"] for feature in features} == {
        "urn:ogc:def:crs:OGC:1.3:CRS84"
    }

    vertices = [
        (feature["properties"]["plan_no"], index, *vertex)
        for feature in features
        for index, vertex in enumerate(feature["geometry"]["coordinates"][0])
    ]
    projected_df = to_national_grid(
        create_dataframe(
            spark,
            "plan_no string, place int, longitude double, latitude double",
            vertices,
        )
    )
    ring = enumerate([(0, 0), (1000, 0), (1000, 1000), (0, 1000), (0, 0)])
    expected = [
        (row.plan_no, index, row.xmin + x, row.ymin + y)
        for index, (x, y) in ring
        for row in layer_df.collect()
    ]
    assert_same_rows(
        projected_df.selectExpr(
            "plan_no", "place", "round(easting, 1)", "round(northing, 1)"
        ),
        expected,
    )
