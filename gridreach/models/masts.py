"""Mast location estimation from the positions and signal strengths of each cell's readings.

Readings are first averaged into small spatial bins (spots), so a stationary vehicle does not overweight a location.
Distant masts reuse cell ids, so each id's spots are split into connected components, one per mast. Starting from the
amplitude-weighted centroid, a coarse-to-fine grid search finds the position that best fits a log-distance path loss
model. A mast observed from only one straight road may be placed on the wrong side of it.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridreach.operators.joins import join_lookup
from gridreach.operators.readings import operator_columns, unpivot_by_operator
from gridreach.plans.signal.placement import project_readings
from gridreach.regions import VALID_LOCATION_BOX
from gridreach.schemas import COORDINATES, RSSI_RANGE, measure_columns
from gridreach.session import checkpoint
from gridreach.sources.datasets import load
from gridreach.spatial.components import (
    label_connected_components,
    build_neighbour_links,
)
from gridreach.spatial.national_grid import to_wgs84
from gridreach.spatial.squares import CELL_COLUMNS, position_to_cell

SPOT_METRES = 100
GAP_METRES = 4000

# Path loss in decibels per tenfold increase in distance, and the assumed antenna height.
_PATH_LOSS_PER_DECADE = 27
_ANTENNA_METRES = 50
# Spacing of the 5x5 candidate grid in each search step, centred on the current best position.
_SEARCH_STEPS_METRES = (1200, 400, 120)
# Penalty in squared decibels per squared kilometre from the initial position. Regularises masts with few observations.
_DISPLACEMENT_PENALTY = 8

_CELL_KEY = ["operator", "pci"]
_MAST_KEY = [*_CELL_KEY, "component"]


def mast_location_estimate(
    spark: SparkSession, data_dir: str, *, gap_metres: int = GAP_METRES
) -> DataFrame:
    """Estimate the position of every observed mast, with sample counts and goodness of fit.

    ``spots`` and ``readings`` count a mast's observations, and ``misfit_db`` is the RMS residual of the fitted
    path loss model.
    """
    return estimate_masts(load(spark, data_dir, "signal_readings"), gap_metres)


def estimate_masts(readings: DataFrame, gap_metres: int = GAP_METRES) -> DataFrame:
    """Return one row per operator, ``pci`` and ``mast_no``. An id's readings up to ``gap_metres`` apart share a mast."""
    spots = _assign_components(_aggregate_spots(readings), gap_metres)
    amplitude = "power(10, rssi / 20)"
    initial_positions = spots.groupBy(*_MAST_KEY).agg(
        *(
            F.expr(f"sum({amplitude} * {axis}) / sum({amplitude}) AS start_{axis}")
            for axis in "xy"
        ),
        F.count("*").alias("spots"),
        F.sum("samples").alias("readings"),
    )
    masts = initial_positions.selectExpr(
        "*", "start_x AS easting", "start_y AS northing"
    )
    for step in _SEARCH_STEPS_METRES:
        masts = _refine_positions(checkpoint(masts), spots, step)
    mast_no = (
        F.row_number()
        .over(Window.partitionBy(*_CELL_KEY).orderBy("component"))
        .alias("mast_no")
    )
    diagnostic_columns = ["spots", "readings", "misfit_db"]
    return to_wgs84(masts).select(
        *_CELL_KEY, mast_no, *COORDINATES, "easting", "northing", *diagnostic_columns
    )


def _aggregate_spots(readings: DataFrame) -> DataFrame:
    """Compute the mean position and rssi per operator, cell id and spatial bin."""
    points = project_readings(
        readings.filter(VALID_LOCATION_BOX.contains()),
        measure_columns("rssi"),
        *measure_columns("pci"),
    )
    return (
        unpivot_by_operator(
            points,
            ["easting", "northing"],
            lambda operator: operator_columns(operator, ["pci", "rssi"]),
        )
        .filter(F.col("pci").isNotNull() & F.col("rssi").between(*RSSI_RANGE))
        .withColumns(position_to_cell("easting", "northing", SPOT_METRES))
        .groupBy(*_CELL_KEY, *CELL_COLUMNS)
        .agg(
            *map(
                F.expr,
                [
                    "avg(easting) AS x",
                    "avg(northing) AS y",
                    "avg(rssi) AS rssi",
                    "count(*) AS samples",
                ],
            )
        )
    )


def _assign_components(spots: DataFrame, gap_metres: int) -> DataFrame:
    """Add ``component``, identifying each spot's connected component within its cell id."""
    binned_spots = checkpoint(spots.withColumns(position_to_cell("x", "y", gap_metres)))
    cells = (
        binned_spots.select(*_CELL_KEY, *CELL_COLUMNS)
        .distinct()
        .withColumn("label", F.expr("shiftleft(cell_x, 32) + cell_y"))
    )
    components = label_connected_components(
        cells, build_neighbour_links(cells, _CELL_KEY), "label", _CELL_KEY
    )
    return checkpoint(
        join_lookup(
            binned_spots, components.drop("label"), [*_CELL_KEY, *CELL_COLUMNS]
        ).drop(*CELL_COLUMNS)
    )


def _refine_positions(masts: DataFrame, spots: DataFrame, step: int) -> DataFrame:
    """Move each mast to the lowest-cost candidate in the surrounding grid, and set its ``misfit_db``.

    Given a candidate position, each spot implies a transmit power. The best fit minimises the variance of those powers.
    """

    def implied_power(dx: int, dy: int) -> str:
        squared_distance = f"(east + {dx}) * (east + {dx}) + (north + {dy}) * (north + {dy}) + {_ANTENNA_METRES**2}"
        return f"rssi + {_PATH_LOSS_PER_DECADE / 2}D * log10({squared_distance})"

    offsets = dict(enumerate(product(range(-2 * step, 2 * step + 1, step), repeat=2)))
    candidate_exprs = (
        f"struct({dx} AS dx, {dy} AS dy, var_pop(power_{n}) AS variance)"
        for n, (dx, dy) in offsets.items()
    )
    candidates = (
        join_lookup(spots, masts.select(*_MAST_KEY, "easting", "northing"), _MAST_KEY)
        .selectExpr(*_MAST_KEY, "rssi", "easting - x AS east", "northing - y AS north")
        .selectExpr(
            *_MAST_KEY,
            *(
                f"{implied_power(*offset)} AS power_{n}"
                for n, offset in offsets.items()
            ),
        )
        .groupBy(*_MAST_KEY)
        .agg(F.expr(f"array({', '.join(candidate_exprs)}) AS trials"))
    )
    displacement_km2 = "(power(easting + t.dx - start_x, 2) + power(northing + t.dy - start_y, 2)) / 1e6"
    cost = f"spots * t.variance + {_DISPLACEMENT_PENALTY} * {displacement_km2}"
    updates = {
        "easting": "easting + best.dx",
        "northing": "northing + best.dy",
        "misfit_db": "sqrt(best.variance)",
    }
    return (
        masts.join(candidates, _MAST_KEY)
        .withColumn(
            "best",
            F.expr(f"array_min(transform(trials, t -> struct({cost} AS cost, t))).t"),
        )
        .withColumns({name: F.expr(value) for name, value in updates.items()})
        .drop("best", "trials")
    )
