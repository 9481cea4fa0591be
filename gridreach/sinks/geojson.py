"""Newline-delimited GeoJSON exports for web maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridreach.operators.columns import quoted
from gridreach.spatial.national_grid import to_wgs84
from gridreach.spatial.squares import BOUNDS_COLUMNS, RING_CORNERS
from gridreach.storage import files

_CRS = "struct('name' AS type, struct('urn:ogc:def:crs:OGC:1.3:CRS84' AS name) AS properties) AS crs"


def write_geojson(squares_df: DataFrame, path: str) -> None:
    """Write rows with national grid bounds as one Feature per line, using the other columns as properties.

    Corners are reprojected to WGS84, longitude first, as GeoJSON requires. Each feature declares its CRS.
    """
    properties = F.struct(
        *(quoted(name) for name in squares_df.columns if name not in BOUNDS_COLUMNS)
    ).alias("properties")
    stack_args = ", ".join(
        f"{index}, {x}, {y}" for index, (x, y) in enumerate(RING_CORNERS)
    )
    corners_df = squares_df.select(*BOUNDS_COLUMNS, properties).selectExpr(
        "*", f"stack({len(RING_CORNERS)}, {stack_args}) AS (corner, easting, northing)"
    )
    ring_sql = ", ".join(
        f"array(max(IF(corner = {index}, longitude, NULL)), max(IF(corner = {index}, latitude, NULL)))"
        for index in range(len(RING_CORNERS))
    )
    feature = F.expr(f"struct('Feature' AS type, {_CRS}, properties, geometry)")
    features_df = (
        to_wgs84(corners_df)
        .groupBy(*BOUNDS_COLUMNS, "properties")
        .agg(
            F.expr(
                f"struct('Polygon' AS type, array(array({ring_sql})) AS coordinates) AS geometry"
            )
        )
        .select(F.to_json(feature, {"ignoreNullFields": "false"}))
    )
    with files.publishing(squares_df.sparkSession, path) as staging_path:
        features_df.write.text(staging_path)


def read_geojson(
    spark: SparkSession, path: str, properties_schema: StructType
) -> DataFrame:
    """Read polygon features as the given properties, ``geometry_type`` and the exterior ``ring`` of [x, y] pairs."""
    geometry_schema = StructType.fromDDL(
        "type string, coordinates array<array<array<double>>>"
    )
    schema = (
        StructType()
        .add("properties", properties_schema)
        .add("geometry", geometry_schema)
    )
    features_df = spark.read.json(path, schema, mode="FAILFAST")
    return features_df.selectExpr(
        "properties.*",
        "geometry.type AS geometry_type",
        "geometry.coordinates[0] AS ring",
    )
