"""Signal statistics by district and by postcode."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridreach.functions.aggregates import flag_percentage, percentage
from gridreach.functions.wkb import read_rings
from gridreach.operators.joins import join_lookup
from gridreach.operators.premises import get_latest_rows
from gridreach.operators.quantiles import (
    GRAND_TOTAL_COLUMN,
    group_medians,
    group_quantiles,
    spread_for_counting,
)
from gridreach.operators.readings import (
    unpivot_by_operator,
    reading_month,
    valid_measures,
)
from gridreach.plans.signal.placement import (
    RSRP_COLUMNS,
    load_squares,
    project_readings,
    compute_square_levels,
    with_shape_position,
)
from gridreach.schemas import (
    COORDINATES,
    GOOD_RSRP,
    READING_KEY,
    measure_column,
    measure_columns,
)
from gridreach.session import checkpoint
from gridreach.sources.datasets import load
from gridreach.spatial.nearest import with_nearest_site
from gridreach.spatial.polygons import join_points_to_polygons
from gridreach.spatial.squares import join_points_to_squares

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def district_signal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each operator's RSRP within district boundary polygons, including unsurveyed districts.

    Returns one row per district and operator, with the exact 10th, 50th and 90th percentiles. Readings in a polygon's
    hole or on its boundary are excluded from that district.
    """
    readings = load(spark, data_dir, "signal_readings")
    districts = load(spark, data_dir, "districts")
    boundaries = districts.select("ladcd", read_rings(F.unhex("shape")).alias("rings"))
    district_readings = join_points_to_polygons(
        readings.select(*COORDINATES, *valid_measures(readings, RSRP_COLUMNS)),
        boundaries,
        "ladcd",
    )
    counts = [
        F.count("*").alias("readings"),
        *(F.count(name).alias(f"measured_{name}") for name in RSRP_COLUMNS),
    ]
    district_stats = group_quantiles(
        district_readings, ["ladcd"], RSRP_COLUMNS, list(PERCENTILES.values()), *counts
    )

    def build_metric_columns(operator: str) -> dict[str, Column]:
        name = measure_column("rsrp", operator)
        percentiles = {
            label: F.col(name)[index] for index, label in enumerate(PERCENTILES)
        }
        return {
            "readings": F.zeroifnull("readings"),
            "measured": F.zeroifnull(f"measured_{name}"),
            **percentiles,
        }

    return unpivot_by_operator(
        districts.join(district_stats, "ladcd", "left"), ["ladcd"], build_metric_columns
    )


def nearest_postcode_signal(
    spark: SparkSession, data_dir: str, *, max_metres: float = 1000.0
) -> DataFrame:
    """Match each reading to its nearest postcode within ``max_metres`` and return median roadside RSSI per postcode.

    Distances are great-circle metres. Ties between postcodes with the same coordinates are broken alphabetically.
    """
    readings = load(spark, data_dir, "signal_readings")
    rssi_columns = measure_columns("rssi")
    postcodes = load(spark, data_dir, "postcode_points").selectExpr(
        "postcode", "lat AS latitude", "lon AS longitude"
    )
    points = readings.select(*COORDINATES, *valid_measures(readings, rssi_columns))
    aggregates = [
        F.count("*").alias("readings"),
        F.avg("distance_m").alias("mean_distance_m"),
    ]
    matched = with_nearest_site(points, postcodes, "postcode", max_metres).drop(
        *COORDINATES
    )
    with spread_for_counting(matched, ["postcode"], len(rssi_columns)) as repartitioned:
        return group_medians(
            repartitioned,
            ["postcode"],
            rssi_columns,
            *aggregates,
            whole=F.col(GRAND_TOTAL_COLUMN),
        )


def postcode_signal_and_gigabit(
    spark: SparkSession, data_dir: str, *, low_gigabit_pct: float = 50.0
) -> DataFrame:
    """Join each postcode's gigabit coverage to the signal in its square, to find postcodes where both are poor.

    A postcode is ``underserved`` if its gigabit coverage is below ``low_gigabit_pct`` and no operator has good signal
    in its square. The flag is null if either input is unknown.
    """
    gigabit = (
        get_latest_rows(
            load(spark, data_dir, "premises_2025"), "postcode", "current_gigabit"
        )
        .groupBy("postcode")
        .agg(
            F.count("*").alias("premises"),
            flag_percentage("current_gigabit", of_nothing=None).alias("gigabit_pct"),
        )
    )
    squares = checkpoint(load_squares(spark, data_dir).drop("ring"))
    levels = compute_square_levels(load(spark, data_dir, "signal_readings"), squares)
    signal = levels.select("plan_no", "best_rsrp", "operators_good").dropna()
    postcodes = join_points_to_squares(
        with_shape_position(load(spark, data_dir, "postcode_points")), squares, "left"
    )
    has_low_gigabit = F.col("gigabit_pct") < low_gigabit_pct
    has_weak_signal = F.col("best_rsrp") < GOOD_RSRP
    return (
        join_lookup(postcodes, signal, ["plan_no"], "left")
        .join(gigabit, "postcode")
        .select(
            "postcode",
            "premises",
            "gigabit_pct",
            "plan_no",
            "best_rsrp",
            "operators_good",
        )
        .withColumn(
            "underserved",
            F.when(
                has_low_gigabit.isNotNull() & has_weak_signal.isNotNull(),
                has_low_gigabit & has_weak_signal,
            ),
        )
    )


def survey_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank inhabited squares for the next survey, prioritising those with missing or stale readings.

    Squares are ordered by last survey month (nulls first), then by premises count descending. ``cumulative_pct`` is
    the percentage of all premises matched to a square that would be covered by surveying up to that ``priority``.
    """
    squares = checkpoint(load_squares(spark, data_dir).drop("ring"))
    postcodes = join_points_to_squares(
        with_shape_position(load(spark, data_dir, "postcode_points")), squares
    )
    premises_counts = (
        get_latest_rows(load(spark, data_dir, "premises_2025"), "postcode")
        .groupBy("postcode")
        .count()
    )
    inhabited_squares = (
        postcodes.join(premises_counts, "postcode")
        .groupBy("plan_no")
        .agg(F.sum("count").alias("premises"))
    )

    points = project_readings(
        load(spark, data_dir, "signal_readings"),
        [],
        *READING_KEY,
        reading_month().alias("month"),
    )
    surveyed_squares = (
        join_points_to_squares(points, squares)
        .groupBy("plan_no")
        .agg(
            F.count_distinct(*READING_KEY).alias("readings"),
            F.max("month").alias("last_month"),
        )
    )
    # These windows are unpartitioned, but hold at most one row per grid square.
    priority_window = Window.orderBy(
        F.asc_nulls_first("last_month"), F.desc("premises"), "plan_no"
    )
    cumulative_pct = percentage(
        F.sum("premises").over(priority_window),
        F.sum("premises").over(Window.partitionBy()),
    )
    rank_columns = {
        "priority": F.row_number().over(priority_window),
        "cumulative_pct": cumulative_pct,
    }
    return (
        inhabited_squares.join(surveyed_squares, "plan_no", "left")
        .fillna(0, "readings")
        .withColumns(rank_columns)
    )
