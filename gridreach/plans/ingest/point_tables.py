"""Catalog tables of regional readings with a WGS84 point geometry, for use in GIS tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.functions.text import point_wkt
from gridreach.functions.wkb import point_wkb
from gridreach.operators.cleaning import clean_standard
from gridreach.operators.columns import cast_to_layout
from gridreach.plans.ingest.drift import combine_archives
from gridreach.plans.ingest.members import RECORD_KEY
from gridreach.regions import REGION_BOX, Box
from gridreach.schemas import COORDINATES, MONTH, READING_KEY, SCANNER_FILE_SCHEMA
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace

POINT_TABLE = "signal_points"
CLEAN_POINT_TABLE = "clean_signal_points"


def signal_point_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX
) -> DataFrame:
    """Load the readings inside a bounding box into a new table and add a geometry column. Fails if the table exists.

    Returns each stored reading's point (longitude, latitude) as hex WKB and as WKT.
    """
    database = Workspace(spark, out_dir).database
    database.save(
        POINT_TABLE,
        load(spark, data_dir, "signal_readings").filter(box.contains()),
        if_exists="fail",
    )
    points = database.add_columns(POINT_TABLE, {"geom": _point()})
    geom_wkt = point_wkt(F.col("longitude"), F.col("latitude"))
    return points.select(
        *READING_KEY,
        *COORDINATES,
        F.hex("geom").alias("geom_hex"),
        geom_wkt.alias("geom_wkt")
    )


def archives_to_point_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX
) -> DataFrame:
    """Run the end-to-end ingest: zip archives to regional extracts, then combined, cleaned and point tables.

    Standard cleaning applies, so a column with non-numeric text in any member also loses its negative values. Returns
    the 49 scanner columns and the hex WKB point for every record. Extra columns are stored but not returned.
    """
    workspace = Workspace(spark, out_dir)
    combined = combine_archives(
        load(spark, data_dir, "signal_archives"), workspace, box
    )
    cleaned = workspace.write("clean", clean_standard(combined, labels=["member"]))
    points = workspace.database.save(
        CLEAN_POINT_TABLE, cleaned.withColumn("geom", _point())
    )
    source_columns = cast_to_layout(
        points, {**dict.fromkeys(SCANNER_FILE_SCHEMA, "double"), MONTH: "date"}
    )
    return points.select(*RECORD_KEY, *source_columns, F.hex("geom").alias("geom_hex"))


def _point() -> Column:
    return point_wkb(x="longitude", y="latitude")
