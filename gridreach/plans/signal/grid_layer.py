"""The published map layer: median signal strength and quality per operator for each surveyed 1 km square."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.operators.columns import columns_matching
from gridreach.operators.readings import valid_measures
from gridreach.plans.signal.placement import (
    LEVEL_DECIMALS,
    load_squares,
    project_readings,
    square_medians,
    store_squares,
)
from gridreach.regions import REGION_BOX, REGION_TILE, Box
from gridreach.schemas import COORDINATES, measure_column
from gridreach.sinks.geojson import read_geojson, write_geojson
from gridreach.sources.datasets import load
from gridreach.spatial.national_grid import to_national_grid
from gridreach.spatial.squares import BOUNDS_COLUMNS
from gridreach.storage.workspace import Workspace

LAYER = "grid_median_signal"
# Regex selecting the signal strength and signal quality columns to include in the layer.
LAYER_MEASURES = "rssi|sinr"
_CORNERS = ("sw", "se", "ne", "nw")


def grid_median_signal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
    tile: str = REGION_TILE,
) -> DataFrame:
    """Build a region's map layer from stored tables, register it as a temp view and export it as GeoJSON.

    Returns one row per square in the tile that has a reading inside the bounding box, with the exact median of each
    RSSI and SINR column and the square's bounds in metres. Readings exactly on a grid line are excluded.
    """
    workspace = Workspace(spark, out_dir)
    squares = store_squares(load(spark, data_dir, "grid_1km"), tile, workspace.database)
    regional_readings = load(spark, data_dir, "signal_readings").filter(box.contains())
    # Pack the wide row into a struct so each reprojection step only has to pass through one column.
    projected = to_national_grid(
        regional_readings.select(*COORDINATES, F.struct("*").alias("reading"))
    )
    stored_readings = workspace.database.save(
        "regional_readings", projected.select("reading.*", "easting", "northing")
    )

    measures = columns_matching(stored_readings, LAYER_MEASURES)
    layer = build_median_layer(
        stored_readings.select(
            "easting", "northing", *valid_measures(stored_readings, measures)
        ),
        squares,
    )
    layer.createOrReplaceTempView(LAYER)
    write_geojson(layer, workspace.export_path)
    return layer


def grid_geojson_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
    tile: str = REGION_TILE,
) -> DataFrame:
    """Export the map layer as GeoJSON in longitude and latitude for web maps, then read it back.

    The export has one feature per line. The returned DataFrame contains each feature's properties and four corners.
    """
    path = Workspace(spark, out_dir).export_path
    layer = _build_regional_layer(spark, data_dir, box, tile)
    write_geojson(layer, path)
    corners = [
        f"ring[{index}][{axis}] AS {corner}_{name}"
        for index, corner in enumerate(_CORNERS)
        for axis, name in enumerate(("lon", "lat"))
    ]
    return read_geojson(spark, path, layer.drop(*BOUNDS_COLUMNS).schema).selectExpr(
        "* EXCEPT (ring)", *corners
    )


def dual_operator_squares(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "3uk",
    second: str = "ee",
    box: Box = REGION_BOX,
    tile: str = REGION_TILE,
) -> DataFrame:
    """Compare two operators' median RSSI in squares where both were measured. ``rssi_gap`` is second minus first."""
    rssi_columns = [measure_column("rssi", operator) for operator in (first, second)]
    common_squares = _build_regional_layer(
        spark, data_dir, box, tile, "|".join(rssi_columns)
    ).dropna(subset=rssi_columns)
    return common_squares.select(
        "plan_no",
        *rssi_columns,
        F.round(F.col(rssi_columns[1]) - F.col(rssi_columns[0]), LEVEL_DECIMALS).alias(
            "rssi_gap"
        ),
    )


def build_median_layer(points: DataFrame, squares: DataFrame) -> DataFrame:
    """Return the name, median layer measures and bounds of each square that contains a point."""
    measures = columns_matching(points, LAYER_MEASURES)
    return square_medians(points, squares, measures).select(
        "plan_no", *measures, *BOUNDS_COLUMNS
    )


def _build_regional_layer(
    spark: SparkSession,
    data_dir: str,
    box: Box,
    tile: str,
    pattern: str = LAYER_MEASURES,
) -> DataFrame:
    readings = load(spark, data_dir, "signal_readings").filter(box.contains())
    points = project_readings(readings, columns_matching(readings, pattern))
    return build_median_layer(points, load_squares(spark, data_dir, tile))
