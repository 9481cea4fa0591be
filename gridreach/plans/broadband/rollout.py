"""Gigabit rollout coverage, suppliers and projections, based on the latest release."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridreach.functions.aggregates import percentage
from gridreach.functions.wkb import read_point
from gridreach.operators.joins import broadcast_if_small, with_group_totals
from gridreach.operators.premises import get_latest_rows
from gridreach.schemas import (
    DISTRICT_CODE,
    PROGRAMMES,
    RELEASE_2025,
    STATUS,
    WHITE_STATUS,
)
from gridreach.session import checkpoint
from gridreach.sources.datasets import load
from gridreach.spatial.clusters import cluster_points


def district_gigabit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gigabit coverage by district, by combined authority and overall, using premises counts at each level.

    ``level`` identifies the aggregation level, since a null district or authority can also mean that it is unknown.
    """
    flags = ("current_gigabit", "future_gigabit")
    counts = {
        "premises": F.count("*"),
        "white": F.count_if(F.col(STATUS) == WHITE_STATUS),
    }
    counts |= {f"{flag}_true": F.count_if(flag) for flag in flags} | {
        f"{flag}_known": F.count(flag) for flag in flags
    }
    postcode_counts = checkpoint(
        _load_current_premises(
            spark, data_dir, f"{DISTRICT_CODE} AS ladcd", "postcode", STATUS, *flags
        )
        .groupBy("ladcd", "postcode")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(
            broadcast_if_small(
                load(spark, data_dir, "districts").select("ladcd", "cauthnm")
            ),
            "ladcd",
            "left",
        )
    )
    totals = {name: F.zeroifnull(F.sum(name)) for name in counts}
    shares = {
        flag: percentage(
            totals[f"{flag}_true"], totals[f"{flag}_known"], of_nothing=math.nan
        )
        for flag in flags
    }
    agg_exprs = [
        totals["premises"].alias("premises"),
        F.count_distinct("postcode").alias("postcodes"),
        totals["white"].alias("white"),
        *(share.alias(f"{flag}_prop") for flag, share in shares.items()),
    ]
    grouping_sets = {
        "district": ["cauthnm", "ladcd"],
        "authority": ["cauthnm"],
        "all": [],
    }
    rollups = (
        postcode_counts.groupBy(*keys)
        .agg(*agg_exprs)
        .select(F.lit(level).alias("level"), "*")
        for level, keys in grouping_sets.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), rollups)


def supplier_programme_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's premises, postcode and contract counts and its share of each funding programme.

    Supplier names are trimmed and lowercased before grouping. A premises is counted in every programme for which it
    has a supplier.
    """
    programme_structs_sql = ", ".join(
        f"struct('{programme}' AS programme, bduk_{programme}_supplier AS supplier, bduk_{programme}_contract_name AS contract)"
        for programme in PROGRAMMES
    )
    footprints = (
        _load_current_premises(
            spark,
            data_dir,
            "postcode",
            "current_gigabit",
            *RELEASE_2025.name_lists.values(),
        )
        .selectExpr(
            "postcode", "current_gigabit", f"inline(array({programme_structs_sql}))"
        )
        .filter("trim(supplier) != ''")
        .groupBy("programme", F.lower(F.trim("supplier")).alias("supplier"))
        .agg(
            F.count("*").alias("premises"),
            F.count_if("current_gigabit").alias("gigabit_premises"),
            F.count_distinct("postcode").alias("postcodes"),
            F.count_distinct("contract").alias("contracts"),
        )
    )
    with_totals = with_group_totals(
        footprints, ["programme"], F.sum("premises").alias("total")
    )
    return with_totals.select(
        *footprints.columns,
        percentage(F.col("premises"), F.col("total")).alias("share_pct"),
    )


def rollout_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each district's quarterly gigabit coverage from the due dates of subsidised builds.

    Assumes that every build completes on schedule. Quarters with no builds due are included.
    """
    due_quarter = f"IF(current_gigabit, NULL, trunc({RELEASE_2025.coverage_date}, 'quarter')) AS quarter"
    quarterly_counts = (
        _load_current_premises(
            spark, data_dir, f"{DISTRICT_CODE} AS ladcd", "current_gigabit", due_quarter
        )
        .filter(F.col("ladcd").isNotNull())
        .groupBy("ladcd", "quarter")
        .agg(
            F.count("*").alias("premises"),
            F.count_if("current_gigabit").alias("served"),
            F.count("quarter").alias("due"),
        )
    )
    district_window = Window.partitionBy("ladcd")
    ordered_window = district_window.orderBy("quarter")
    running_totals = quarterly_counts.withColumns(
        {
            "cumulative_due": F.sum("due").over(ordered_window),
            "district_served": F.sum("served").over(district_window),
            "district_premises": F.sum("premises").over(district_window),
            # Forward-fill each quarter's totals up to, but not including, the next quarter with builds due.
            "until": F.coalesce(
                F.add_months(F.lead("quarter").over(ordered_window), -3), "quarter"
            ),
        }
    )
    gap_filled = running_totals.withColumn(
        "quarter_start", F.expr("explode(sequence(quarter, until, INTERVAL 3 MONTHS))")
    )
    return gap_filled.selectExpr(
        "ladcd",
        "quarter_start",
        "IF(quarter_start = quarter, due, 0) AS due",
        "cumulative_due",
        "100D * (cumulative_due + district_served) / district_premises AS projected_pct",
    )


def white_postcode_clusters(
    spark: SparkSession, data_dir: str, *, max_metres: float = 1000.0
) -> DataFrame:
    """Cluster postcodes with subsidy-eligible premises into build areas by single linkage within ``max_metres``.

    Returns one row per postcode with its cluster's first postcode (``cluster_id``) and postcode and premises counts.
    """
    white_counts = (
        _load_current_premises(spark, data_dir, "postcode", STATUS)
        .filter(F.col(STATUS) == WHITE_STATUS)
        .groupBy("postcode")
        .agg(F.count("*").alias("white_premises"))
    )
    positions = load(spark, data_dir, "postcode_points").select(
        "postcode", read_point("shape").alias("point")
    )
    points = white_counts.join(
        positions.select("postcode", "point.*").dropna(), "postcode"
    )
    clustered = cluster_points(points, "postcode", max_metres).selectExpr(
        *white_counts.columns, "cluster AS cluster_id"
    )
    size_aggs = [
        F.count("*").alias("cluster_postcodes"),
        F.sum("white_premises").alias("cluster_premises"),
    ]
    return with_group_totals(clustered, ["cluster_id"], *size_aggs)


def _load_current_premises(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return get_latest_rows(
        load(spark, data_dir, RELEASE_2025.dataset), *map(F.expr, columns)
    )
