"""Jobs that filter the national readings by geographic area."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.operators.joins import join_lookup
from gridreach.operators.readings import reading_month
from gridreach.regions import LATITUDE_BAND, VALID_LOCATION_BOX, REGION_BOX, Box
from gridreach.session import checkpoint
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace

_EXTENT_COLUMNS = ["min_lat", "max_lat", "min_lon", "max_lon"]
# Height of the latitude strips used as the equi-join key between readings and candidate bounding boxes.
_STRIP_DEGREES = 0.125


def latitude_band_extract(
    spark: SparkSession, data_dir: str, *, box: Box = LATITUDE_BAND
) -> DataFrame:
    """Filter the readings to a latitude band, regardless of longitude."""
    return (
        load(spark, data_dir, "signal_readings")
        .filter(box.contains())
        .drop("delivered_at")
    )


def source_file_extents(
    spark: SparkSession, data_dir: str, *, box: Box = REGION_BOX
) -> DataFrame:
    """Compute each file's spatial extent and month range, so files outside a bounding box can be skipped.

    The extent uses only readings with a valid location, since one lost GPS fix would stretch it across the globe.
    """
    has_location = VALID_LOCATION_BOX.contains()
    extents = (
        load(spark, data_dir, "signal_readings")
        .withColumn("month", reading_month())
        .groupBy("source_file")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(has_location).alias("located"),
            *_extent_aggregates(
                F.when(has_location, F.col("latitude")),
                F.when(has_location, F.col("longitude")),
            ),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count_if(box.contains()).alias("in_region"),
        )
    )
    return extents.withColumn(
        "overlaps_region", box.overlaps(*map(F.col, _EXTENT_COLUMNS)).eqNullSafe(True)
    )


def authority_box_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one partition per combined authority, with the readings in its postcodes' bounding box, in a single scan.

    Returns each authority's bounding box with its reading and source file counts.
    """
    directory = load(spark, data_dir, "postcode_directory")
    districts = load(spark, data_dir, "districts")
    boxes = checkpoint(_compute_authority_bounds(directory, districts))
    strips = boxes.withColumn(
        "_strip", F.explode(F.sequence(_strip("min_lat"), _strip("max_lat")))
    )
    readings = load(spark, data_dir, "signal_readings").filter(
        VALID_LOCATION_BOX.contains()
    )
    matched_readings = (
        join_lookup(
            readings.withColumn("_strip", _strip("latitude")), strips, ["_strip"]
        )
        .filter(
            "latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon"
        )
        .drop("_strip", *_EXTENT_COLUMNS)
    )
    extracts = Workspace(spark, out_dir).write(
        "authorities", matched_readings, partition_by=["cauthnm"]
    )
    # Partition paths do not distinguish an empty authority name from null.
    counts = (
        extracts.fillna("", "cauthnm")
        .groupBy("cauthnm")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("source_file").alias("source_files"),
        )
    )
    return boxes.join(counts, "cauthnm", "left").fillna(0, ["readings", "source_files"])


def _compute_authority_bounds(directory: DataFrame, districts: DataFrame) -> DataFrame:
    authority_lookup = districts.filter(F.col("cauthnm").isNotNull()).selectExpr(
        "ladcd AS oslaua", "cauthnm"
    )
    located = directory.filter(VALID_LOCATION_BOX.contains("lat", "lon"))
    return (
        located.join(authority_lookup, "oslaua")
        .groupBy("cauthnm")
        .agg(*_extent_aggregates(F.col("lat"), F.col("lon")))
    )


def _extent_aggregates(latitude: Column, longitude: Column) -> list[Column]:
    bounds = (
        agg_func(axis) for axis in (latitude, longitude) for agg_func in (F.min, F.max)
    )
    return [
        bound.alias(name) for bound, name in zip(bounds, _EXTENT_COLUMNS, strict=True)
    ]


def _strip(latitude: str) -> Column:
    return F.floor(F.col(latitude) / _STRIP_DEGREES)
