"""Per-square signal maps for the entire surveyed area."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.operators.joins import with_group_totals
from gridreach.operators.quantiles import (
    GRAND_TOTAL_COLUMN,
    group_medians,
    spread_for_counting,
)
from gridreach.operators.readings import operator_columns, unpivot_by_operator
from gridreach.plans.signal.placement import (
    RSRP_COLUMNS,
    load_squares,
    project_readings,
    compute_square_levels,
)
from gridreach.regions import VALID_LOCATION_BOX
from gridreach.schemas import GOOD_RSRP, OPERATORS, measure_columns
from gridreach.sources.datasets import load
from gridreach.spatial.components import (
    label_connected_components,
    build_neighbour_links,
)
from gridreach.spatial.spread import fill_from_neighbours
from gridreach.spatial.squares import CELL_COLUMNS, with_square_cell, with_cell

ZOOM_SIZES = (100, 1_000, 10_000, 100_000)
# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 400

_RSSI_COLUMNS = measure_columns("rssi")
# The readings in a cell up to this size usually fit in a single task.
_MAX_TILE_SIZE = 1_000


def approx_grid_medians(
    spark: SparkSession, data_dir: str, *, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Estimate median RSSI and SINR per surveyed square, using sketches that stay small regardless of row count.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    measures = measure_columns("rssi", "sinr")
    points = with_cell(
        project_readings(load(spark, data_dir, "signal_readings"), measures)
    )
    medians = (
        F.percentile_approx(name, 0.5, accuracy).alias(name) for name in measures
    )
    cells = points.groupBy(*CELL_COLUMNS).agg(F.count("*").alias("readings"), *medians)
    return cells.join(
        with_square_cell(load_squares(spark, data_dir)), CELL_COLUMNS
    ).select("plan_no", "readings", *measures)


def best_operator_per_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongest operator and the coverage category for each surveyed square.

    Operators are ranked by median RSRP, with ties broken by their order in ``OPERATORS``. ``coverage`` is 'full',
    'partial' or 'none' when all, some or no operators have good signal, respectively.
    """
    levels = compute_square_levels(
        load(spark, data_dir, "signal_readings"), load_squares(spark, data_dir)
    )
    best_candidates = (
        F.when(F.col(name) == F.col("best_rsrp"), op)
        for name, op in zip(RSRP_COLUMNS, OPERATORS, strict=True)
    )
    good_count = F.col("operators_good")
    return levels.select(
        "plan_no",
        F.coalesce(*best_candidates).alias("best_operator"),
        "best_rsrp",
        "operators_measured",
        good_count,
        F.when(good_count == len(OPERATORS), "full")
        .when(good_count == 0, "none")
        .otherwise("partial")
        .alias("coverage"),
    )


def grid_zoom_levels(
    spark: SparkSession, data_dir: str, *, sizes: tuple[int, ...] = ZOOM_SIZES
) -> DataFrame:
    """Compute the exact median RSSI across all operators at each cell size, for a zoomable map.

    Each size must be a multiple of the previous one, because all zoom levels are derived from the finest grid.
    """
    if any(larger % smaller for smaller, larger in pairwise(sizes)):
        raise ValueError(
            f"Each cell size must be a multiple of the one before: {sizes}"
        )

    readings = load(spark, data_dir, "signal_readings")
    snapped_coords = [
        f"floor({axis} / {sizes[0]}) * {sizes[0]} AS {axis}"
        for axis in ("easting", "northing")
    ]
    points = project_readings(
        readings.filter(VALID_LOCATION_BOX.contains()), _RSSI_COLUMNS
    ).selectExpr(*snapped_coords, *_RSSI_COLUMNS)
    corners = [
        "easting - pmod(easting, cell_size) AS xmin",
        "northing - pmod(northing, cell_size) AS ymin",
    ]
    counts = [
        f"count(*) DIV {len(_RSSI_COLUMNS)} AS readings",
        "count(rssi) AS rssi_values",
    ]
    # Shuffle readings once, by tile. Cells within a tile that is not split across partitions are aggregated locally.
    tile_size = max(
        (size for size in sizes if size <= _MAX_TILE_SIZE), default=sizes[0]
    )
    tile_keys = {
        f"tile_{axis}": F.floor(F.col(axis) / tile_size)
        for axis in ("easting", "northing")
    }
    max_unsplit_size = F.when(F.col(GRAND_TOTAL_COLUMN), tile_size).otherwise(0)
    with spread_for_counting(
        points.withColumns(tile_keys), list(tile_keys), len(sizes) * len(_RSSI_COLUMNS)
    ) as repartitioned:
        levels = repartitioned.withColumn("cell_size", F.explode(F.lit(list(sizes))))
        values = levels.selectExpr(
            "*", *corners, f"explode(array({', '.join(_RSSI_COLUMNS)})) AS rssi"
        )
        is_unsplit = F.col("cell_size") <= max_unsplit_size
        medians = group_medians(
            values,
            ["cell_size", "xmin", "ymin"],
            ["rssi"],
            *map(F.expr, counts),
            whole=is_unsplit,
        )
    return medians.withColumnRenamed("rssi", "median_rssi")


def weak_signal_patches(
    spark: SparkSession, data_dir: str, *, weak_below: float = GOOD_RSRP
) -> DataFrame:
    """Group each operator's weak-signal squares into patches: connected components linked by an edge or corner.

    Returns one row per operator and weak square, with the patch ID (the name of its first square) and patch size.
    Large patches show where a new mast would help most.
    """
    levels = compute_square_levels(
        load(spark, data_dir, "signal_readings"), load_squares(spark, data_dir)
    )
    by_operator = unpivot_by_operator(
        levels,
        ["plan_no", *CELL_COLUMNS],
        lambda operator: operator_columns(operator, ["rsrp"]),
    )
    weak_squares = by_operator.filter(F.col("rsrp") < weak_below).drop("rsrp")
    components = label_connected_components(
        weak_squares,
        build_neighbour_links(weak_squares, ["operator"]),
        "plan_no",
        ["operator"],
    )
    patches = components.selectExpr("operator", "plan_no", "component AS patch_id")
    return with_group_totals(
        patches, ["operator", "patch_id"], F.count("*").alias("patch_squares")
    )


def fill_undriven_squares(
    spark: SparkSession, data_dir: str, *, reach: int = 5
) -> DataFrame:
    """Impute median RSSI for unsurveyed squares up to ``reach`` steps from a surveyed square.

    All operators are pooled. An imputed value is the mean of the edge-adjacent squares that already have a value.
    ``fill_round`` is the number of steps from a measured square.
    """
    points = with_cell(
        project_readings(load(spark, data_dir, "signal_readings"), _RSSI_COLUMNS)
    )
    values = points.select(
        *CELL_COLUMNS, F.explode(F.array(*_RSSI_COLUMNS)).alias("value")
    ).dropna()
    squares = with_square_cell(load_squares(spark, data_dir)).select(
        *CELL_COLUMNS, "plan_no"
    )
    filled = fill_from_neighbours(
        squares.join(
            group_medians(values, CELL_COLUMNS, ["value"]), CELL_COLUMNS, "left"
        ),
        "plan_no",
        reach,
    )
    return filled.selectExpr("plan_no", "value AS rssi", "step AS fill_round")
