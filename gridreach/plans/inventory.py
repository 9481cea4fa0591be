"""Catalog inventory of the tables in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.sources.datasets import table_path
from gridreach.storage.workspace import Workspace

STORED_TABLES = (
    "signal_readings",
    "premises_2024",
    "premises_2025",
    "subsidy_premises",
    "postcode_points",
    "postcode_directory",
    "grid_1km",
    "districts",
)


def catalog_inventory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables: tuple[str, ...] = STORED_TABLES,
    pattern: str = "*code*",
) -> DataFrame:
    """Register the stored tables in a database, and list their columns, sizes and whether they match a name pattern.

    Returns one row per table and column. Tables are registered in place, so no data is copied.
    """
    database = Workspace(spark, out_dir).attach(
        {name: table_path(data_dir, name) for name in tables}
    )
    return database.describe().withColumn(
        "matches_pattern", F.col("table_name").isin(database.table_names(pattern))
    )
