"""Postcode lookup tables used to geocode the published datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.functions.sphere import great_circle_metres
from gridreach.functions.text import geo_point_text, names_where
from gridreach.operators.joins import join_keeping_keys
from gridreach.regions import VALID_LOCATION_BOX, REGION_AUTHORITY, REGION_DISTRICTS
from gridreach.sources.datasets import load, table_path
from gridreach.sources.jdbc import JdbcTable
from gridreach.storage.catalog import Database
from gridreach.storage.workspace import Workspace


def postcode_point_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    districts: tuple[str, ...] = REGION_DISTRICTS,
    source: JdbcTable | None = None,
) -> DataFrame:
    """Copy the given districts' postcodes from the mapping database into a local lookup table with geo points.

    Geo points use the '{lat, lon}' format that open data portals can map. Reads ``data_dir`` if ``source`` is omitted.
    """
    points = source.read(spark) if source else load(spark, data_dir, "postcode_points")
    return store_point_lookup(points, districts, Workspace(spark, out_dir).database)


def authority_postcode_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    authority: str = REGION_AUTHORITY,
    source_database: str | None = None,
) -> DataFrame:
    """Build a combined authority's postcode table from another database's postcode directory and districts tables.

    If ``source_database`` is omitted, the two tables in ``data_dir`` are registered as the source database.
    """
    workspace = Workspace(spark, out_dir)
    table_names = ("postcode_directory", "districts")
    source = (
        source_database
        or workspace.attach(
            {name: table_path(data_dir, name) for name in table_names}
        ).name
    )
    directory, districts = (spark.table(f"{source}.{name}") for name in table_names)
    return store_authority_postcodes(
        directory, districts, authority, workspace.database
    )


def authority_postcode_areas(
    spark: SparkSession, data_dir: str, *, authority: str = REGION_AUTHORITY
) -> DataFrame:
    """List the two-character postcode prefixes of a combined authority, to choose which coverage files to load."""
    authority_districts = _get_authority_districts(
        load(spark, data_dir, "districts"), authority
    )
    postcodes = load(spark, data_dir, "postcode_directory").join(
        authority_districts, "oslaua", "left_semi"
    )
    return postcodes.select(F.substring("pcds", 1, 2).alias("prefix")).distinct()


def lookup_disagreements(
    spark: SparkSession, data_dir: str, *, tolerance_metres: float = 100.0
) -> DataFrame:
    """Reconcile the mapping database with the postcode directory and return the mismatches for each postcode.

    ``problems`` contains 'only_points' or 'only_directory' if the postcode is missing from one lookup, and otherwise
    any of 'district', 'unlocated' and 'position'.
    """
    points = load(spark, data_dir, "postcode_points").selectExpr(
        "postcode",
        "admin_district_code AS points_district",
        "struct(lat, lon) AS point",
    )
    directory = load(spark, data_dir, "postcode_directory").selectExpr(
        "pcds AS postcode", "oslaua AS directory_district", "struct(lat, lon) AS listed"
    )
    in_points = F.col("point").isNotNull()
    in_directory = F.col("listed").isNotNull()
    both_in_bounds = VALID_LOCATION_BOX.contains(
        "point.lat", "point.lon"
    ) & VALID_LOCATION_BOX.contains("listed.lat", "listed.lon")
    has_valid_coordinates = both_in_bounds.eqNullSafe(True)
    distance_metres = great_circle_metres(
        "point.lat", "point.lon", "listed.lat", "listed.lon"
    )
    mismatch_conditions = {
        "only_points": ~in_directory,
        "only_directory": ~in_points,
        "district": in_points
        & in_directory
        & ~F.col("points_district").eqNullSafe(F.col("directory_district")),
        "unlocated": in_points & in_directory & ~has_valid_coordinates,
        "position": has_valid_coordinates & (distance_metres > tolerance_metres),
    }
    return (
        points.join(directory, "postcode", "full")
        .select(
            "postcode",
            names_where(mismatch_conditions).alias("problems"),
            "points_district",
            "directory_district",
        )
        .filter(F.array_size("problems") > 0)
    )


def store_point_lookup(
    points: DataFrame, districts: Sequence[str], database: Database
) -> DataFrame:
    """Save the given districts' postcodes with their district code and geo point."""
    district_points = points.filter(F.col("admin_district_code").isin(*districts))
    lookup = district_points.select(
        "postcode", F.col("admin_district_code").alias("ladcd"), _geo_point()
    )
    return database.save("postcode_lookup", lookup)


def store_authority_postcodes(
    directory: DataFrame, districts: DataFrame, authority: str, database: Database
) -> DataFrame:
    """Save a combined authority's postcodes with their coordinates and district."""
    postcodes = directory.join(_get_authority_districts(districts, authority), "oslaua")
    return database.save(
        "authority_postcodes", postcodes.select("pcds", "lat", "lon", "oslaua", "ladnm")
    )


def join_authority_postcodes(
    postcodes: DataFrame, metrics: DataFrame, postcode_column: str
) -> DataFrame:
    """Join an authority's postcodes to ``metrics``, returning postcode columns, metric columns, then the geo point."""
    return join_keeping_keys(postcodes, metrics, "pcds", postcode_column).select(
        "*", _geo_point()
    )


def _get_authority_districts(districts: DataFrame, authority: str) -> DataFrame:
    return districts.filter(F.col("cauthnm") == authority).selectExpr(
        "ladcd AS oslaua", "ladnm"
    )


def _geo_point() -> Column:
    return geo_point_text(F.col("lat"), F.col("lon")).alias("geo_point_2d")
