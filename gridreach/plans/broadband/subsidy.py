"""Subsidy status by postcode and procurement lot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.functions.aggregates import percentage
from gridreach.operators.columns import exclude_and_rename
from gridreach.operators.joins import join_null_safe
from gridreach.operators.pivot import pivot_counts
from gridreach.operators.ranking import top_per_group
from gridreach.plans.broadband.lookups import (
    join_authority_postcodes,
    store_authority_postcodes,
)
from gridreach.regions import REGION_AUTHORITY
from gridreach.schemas import STATUS, STATUS_COLUMNS, WHITE_STATUS
from gridreach.sinks.csv_export import write_csv
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace

STATUS_VIEW = "subsidy_status_by_postcode"


def subsidy_postcode_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    authority: str = REGION_AUTHORITY
) -> DataFrame:
    """Publish premises counts by subsidy status for each postcode, district and lot of a combined authority.

    Rows with a null UPRN are not counted. The counts are also registered as a temp view, ordered by district.
    """
    workspace = Workspace(spark, out_dir)
    premises = workspace.database.save(
        "subsidy_premises", load(spark, data_dir, "subsidy_premises")
    )
    directory = load(spark, data_dir, "postcode_directory")
    districts = load(spark, data_dir, "districts")
    postcodes = store_authority_postcodes(
        directory, districts, authority, workspace.database
    )

    group_keys = ["postcode", "local_authority_district", "lot_name"]
    pivoted = pivot_counts(
        premises, group_keys, STATUS, list(STATUS_COLUMNS), counted="uprn"
    )
    status_counts = exclude_and_rename(pivoted, rename=STATUS_COLUMNS)
    status_counts.orderBy(
        "local_authority_district", "postcode"
    ).createOrReplaceTempView(STATUS_VIEW)

    dataset = join_authority_postcodes(postcodes, status_counts, "postcode")
    write_csv(dataset, workspace.export_path)
    return dataset


def top_white_postcodes(
    spark: SparkSession, data_dir: str, *, places: int = 20
) -> DataFrame:
    """Return the top postcodes in each procurement lot, ranked by number of subsidy-eligible premises.

    Counts distinct UPRNs. ``lot_share_pct`` is relative to the whole lot, not just the returned postcodes.
    """
    white_counts = (
        load(spark, data_dir, "subsidy_premises")
        .filter(
            (F.col(STATUS) == WHITE_STATUS)
            & F.col("uprn").isNotNull()
            & (F.col("postcode") != "")
        )
        .groupBy("lot_name", "postcode")
        .agg(F.count_distinct("uprn").alias("white_premises"))
    )
    lot_totals = white_counts.groupBy("lot_name").agg(
        F.sum("white_premises").alias("total")
    )
    top_n = top_per_group(
        white_counts,
        ["lot_name"],
        [F.desc("white_premises"), F.asc("postcode")],
        places,
        "place",
    )
    share = percentage(F.col("white_premises"), F.col("total")).alias("lot_share_pct")
    return join_null_safe(top_n, lot_totals, ["lot_name"]).select(
        "lot_name", "place", "postcode", "white_premises", share
    )
