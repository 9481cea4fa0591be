"""Trends in signal strength and surveyed area over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridreach.functions.aggregates import percentage
from gridreach.operators.profile import SKETCH_BUCKET_BITS
from gridreach.operators.quantiles import group_medians
from gridreach.operators.readings import (
    unpivot_by_operator,
    reading_month,
    valid_measures,
)
from gridreach.plans.signal.placement import (
    LEVEL_DECIMALS,
    RSRP_COLUMNS,
    load_squares,
    project_readings,
    square_medians,
)
from gridreach.regions import VALID_LOCATION_BOX, REGION_BOX, Box
from gridreach.schemas import GOOD_RSRP, MONTH, measure_column
from gridreach.sources.datasets import load
from gridreach.spatial.squares import position_to_cell
from gridreach.storage.workspace import Workspace


def monthly_operator_trend(
    spark: SparkSession, data_dir: str, *, box: Box = REGION_BOX
) -> DataFrame:
    """Compute each operator's monthly median RSRP and percentage of good readings within a bounding box.

    The denominator of ``good_pct`` is all readings in the month, including those with null RSRP. ``change_db`` is the
    change from the previous calendar month, or null if that month has no value.
    """
    readings = load(spark, data_dir, "signal_readings").filter(box.contains())
    dated_readings = readings.select(
        F.trunc(reading_month(), "month").alias("month"),
        *valid_measures(readings, RSRP_COLUMNS),
    )
    good_counts = (
        F.count_if(F.col(name) >= GOOD_RSRP).alias(f"good_{name}")
        for name in RSRP_COLUMNS
    )
    monthly_stats = group_medians(
        dated_readings,
        ["month"],
        RSRP_COLUMNS,
        F.count("*").alias("readings"),
        *_measured_counts(),
        *good_counts,
    )

    def build_metric_columns(operator: str) -> dict[str, Column]:
        good_count = F.col(f"good_{measure_column('rsrp', operator)}")
        return {
            **_operator_level_columns(operator),
            "good_pct": percentage(good_count, F.col("readings")),
        }

    month_window = Window.partitionBy("operator").orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    return (
        unpivot_by_operator(
            monthly_stats.dropna(subset="month"),
            ["month", "readings"],
            build_metric_columns,
        )
        .withColumn(
            "change_db",
            F.when(
                is_consecutive,
                _rsrp_change_from(F.lag("median_rsrp").over(month_window)),
            ),
        )
        .select(
            "month",
            "operator",
            "readings",
            "measured",
            "good_pct",
            "median_rsrp",
            "change_db",
        )
    )


def square_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in median RSRP between surveyed years for each square and operator.

    Roads are not surveyed every year, so ``change_db`` is relative to ``previous_year``, the last year with a value.
    """
    points = project_readings(
        load(spark, data_dir, "signal_readings"),
        RSRP_COLUMNS,
        F.year(reading_month()).alias("year"),
    )
    yearly_stats = square_medians(
        points,
        load_squares(spark, data_dir),
        RSRP_COLUMNS,
        *_measured_counts(),
        by=["year"],
    )
    year_window = Window.partitionBy("plan_no", "operator").orderBy("year")
    return (
        unpivot_by_operator(yearly_stats, ["plan_no", "year"], _operator_level_columns)
        .filter("year IS NOT NULL AND measured > 0")
        .select("plan_no", "operator", "year", "measured", "median_rsrp")
        .withColumn("previous_year", F.lag("year").over(year_window))
        .withColumn(
            "change_db", _rsrp_change_from(F.lag("median_rsrp").over(year_window))
        )
    )


def approx_area_surveyed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cell_metres: int = 100,
) -> DataFrame:
    """Estimate the distinct grid cells surveyed per month, per year and overall, from stored monthly HLL sketches.

    A cell surveyed in multiple months counts once per year and once in the total. Reading counts are exact.
    """
    readings = load(spark, data_dir, "signal_readings").filter(
        VALID_LOCATION_BOX.contains() & reading_month().isNotNull()
    )
    points = project_readings(
        readings, [], F.substring(MONTH, 1, len("yyyy-MM")).alias("month")
    )
    cell_hash = F.xxhash64(
        *position_to_cell("easting", "northing", cell_metres).values()
    )
    monthly_sketches = points.groupBy("month").agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(cell_hash, SKETCH_BUCKET_BITS).alias("cells"),
    )
    return rollup_area_by_period(
        Workspace(spark, out_dir).write("monthly_area_sketches", monthly_sketches)
    )


def rollup_area_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly HLL sketches from one or more runs into totals for each month, each year and 'all'."""
    periods = monthly_sketches.selectExpr(
        "*", "explode(array(month, substring_index(month, '-', 1), 'all')) AS period"
    )
    return periods.groupBy("period").agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("approx_cells"),
    )


def _measured_counts() -> list[Column]:
    return [F.count(name).alias(f"measured_{name}") for name in RSRP_COLUMNS]


def _operator_level_columns(operator: str) -> dict[str, Column]:
    name = measure_column("rsrp", operator)
    return {
        "measured": F.col(f"measured_{name}"),
        "median_rsrp": F.round(name, LEVEL_DECIMALS),
    }


def _rsrp_change_from(previous_rsrp: Column) -> Column:
    return F.round(F.col("median_rsrp") - previous_rsrp, LEVEL_DECIMALS)
