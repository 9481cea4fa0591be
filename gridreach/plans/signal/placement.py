"""National grid projection of readings and postcodes, and the per-square statistics used to build the maps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.functions.text import polygon_wkt
from gridreach.functions.wkb import read_point
from gridreach.operators.quantiles import group_medians
from gridreach.operators.readings import valid_measures
from gridreach.regions import REGION_TILE
from gridreach.schemas import COORDINATES, GOOD_RSRP, READING_KEY, measure_columns
from gridreach.sources.datasets import load
from gridreach.sources.jdbc import JdbcTable
from gridreach.spatial.national_grid import to_national_grid, to_wgs84
from gridreach.spatial.squares import (
    BOUNDS_COLUMNS,
    CELL_COLUMNS,
    decode_squares,
    with_square_cell,
    with_cell,
    join_points_to_squares,
)
from gridreach.storage.catalog import Database
from gridreach.storage.workspace import Workspace

RSRP_COLUMNS = measure_columns("rsrp")
# Signal levels are rounded to 0.001 dB for comparison and publication.
LEVEL_DECIMALS = 3


def grid_squares_decode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tile: str = REGION_TILE,
    source: JdbcTable | None = None,
) -> DataFrame:
    """Decode one tile's square geometries from the mapping database into a local table, unless it already exists."""
    grid = source.read(spark) if source else load(spark, data_dir, "grid_1km")
    squares = store_squares(grid, tile, Workspace(spark, out_dir).database)
    return squares.select(
        "plan_no", *BOUNDS_COLUMNS, polygon_wkt(F.col("ring")).alias("geom_wkt")
    )


def national_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every reading to national grid metres. Invalid GPS fixes get a null position."""
    return to_national_grid(
        load(spark, data_dir, "signal_readings").select(*READING_KEY, *COORDINATES)
    )


def readings_in_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every reading with the 1 km square that strictly contains it."""
    gridded_readings = join_points_to_squares(
        national_grid_points(spark, data_dir), load_squares(spark, data_dir)
    )
    return gridded_readings.select(*READING_KEY, "plan_no")


def postcode_shape_to_wgs84(
    spark: SparkSession, data_dir: str, *, tolerance_degrees: float = 0.0001
) -> DataFrame:
    """Derive each postcode's latitude and longitude from its geometry, and flag mismatches with stored coordinates.

    ``disagrees`` is null where the postcode has no point or no stored coordinates to compare.
    """
    derived = to_wgs84(with_shape_position(load(spark, data_dir, "postcode_points")))
    lat_diff = F.abs(F.col("lat") - F.col("latitude"))
    lon_diff = F.abs(F.col("lon") - F.col("longitude"))
    is_mismatch = F.when(
        (lat_diff + lon_diff).isNotNull(),
        F.greatest(lat_diff, lon_diff) > tolerance_degrees,
    )
    return derived.select(
        "postcode", "easting", "northing", *COORDINATES, is_mismatch.alias("disagrees")
    )


def load_squares(
    spark: SparkSession, data_dir: str, tile: str | None = None
) -> DataFrame:
    """Load and decode the grid squares, optionally filtered to one tile."""
    return decode_squares(load(spark, data_dir, "grid_1km"), tile)


def store_squares(grid: DataFrame, tile: str, database: Database) -> DataFrame:
    """Save a tile's decoded squares and return the table. The grid is static, so an existing table is reused."""
    return database.save(
        f"squares_{tile.lower()}", decode_squares(grid, tile), if_exists="keep"
    )


def with_shape_position(postcodes: DataFrame) -> DataFrame:
    """Add the ``easting`` and ``northing`` of the WKB point in ``shape``."""
    decoded = postcodes.withColumn("_point", read_point("shape"))
    return decoded.selectExpr(
        "* EXCEPT (_point)", "_point.x AS easting", "_point.y AS northing"
    )


def project_readings(
    readings: DataFrame, measures: Sequence[str], *extra_columns: Column | str
) -> DataFrame:
    """Reproject readings to the national grid, retaining the valid values of ``measures`` and any ``extra_columns``."""
    return to_national_grid(
        readings.select(
            *COORDINATES, *extra_columns, *valid_measures(readings, measures)
        )
    )


def square_medians(
    points: DataFrame,
    squares: DataFrame,
    measures: Sequence[str],
    *aggregates: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact medians and ``aggregates`` for each non-empty square, further grouped by the ``by`` columns.

    Points are aggregated by grid cell first, so only the aggregated rows are joined to the squares.
    """
    cells = with_cell(points).filter(F.col("cell_x").isNotNull())
    return group_medians(cells, [*CELL_COLUMNS, *by], measures, *aggregates).join(
        with_square_cell(squares), CELL_COLUMNS
    )


def compute_square_levels(readings: DataFrame, squares: DataFrame) -> DataFrame:
    """Compute each surveyed square's median RSRP per operator, best median, and measured and good operator counts."""
    levels = {name: F.round(name, LEVEL_DECIMALS) for name in RSRP_COLUMNS}
    return (
        square_medians(project_readings(readings, RSRP_COLUMNS), squares, RSRP_COLUMNS)
        .withColumns(levels)
        .selectExpr(
            "*",
            f"greatest({', '.join(RSRP_COLUMNS)}) AS best_rsrp",
            f"{' + '.join(f'int({name} IS NOT NULL)' for name in RSRP_COLUMNS)} AS operators_measured",
            f"{' + '.join(f'IF({name} >= {GOOD_RSRP}D, 1, 0)' for name in RSRP_COLUMNS)} AS operators_good",
        )
    )
