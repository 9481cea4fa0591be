"""An exact nearest-neighbour join of points to sites, whose cost per point does not grow with site density.

Sites are indexed on a latitude/longitude grid. Each cell stores only the candidate sites that could be nearest to
some point in it, and dense cells (those with too many candidates) are subdivided. Each point is assigned to its leaf
cell, equi-joined to that cell's candidates, and matched to the closest one.

Positions are unit vectors, whose chord distances sort like great-circle distances and need no trigonometry.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.functions.sphere import EARTH_RADIUS_METRES, unit_vector
from gridreach.operators.columns import with_columns_no_pushdown
from gridreach.operators.joins import join_lookup
from gridreach.regions import VALID_LOCATION_BOX
from gridreach.session import checkpoint
from gridreach.spatial.squares import CELL_COLUMNS, cells_at_offsets

MAX_CANDIDATES_PER_CELL = 48
_SPLITS_PER_AXIS = 3
# Cells at this depth are a few millimetres wide. They keep all their candidates, regardless of the limit.
_MAX_DEPTH = 11
_SAFETY_FACTOR = 1.01


@dataclass(frozen=True)
class _Grid:
    """One level of the grid index. At depth 0, cells are at least ``reach`` radians across at any valid location."""

    reach: float
    depth: int = 0

    @property
    def height(self) -> float:
        return math.degrees(self.reach) * _SAFETY_FACTOR / _SPLITS_PER_AXIS**self.depth

    @property
    def width(self) -> float:
        return self.height / math.cos(math.radians(VALID_LOCATION_BOX.north))

    @property
    def radius(self) -> float:
        """An upper bound on the distance from a cell's centre to any point in it, on the unit sphere."""
        max_width = self.width * math.cos(math.radians(VALID_LOCATION_BOX.south))
        return math.radians(math.hypot(self.height, max_width)) / 2 * _SAFETY_FACTOR

    def cell(self) -> dict[str, Column]:
        """Return a valid point's cell columns, derived from the finest grid so that its cells nest despite rounding."""
        finest_grid = _Grid(self.reach, _MAX_DEPTH)
        scale_factor = _SPLITS_PER_AXIS ** (_MAX_DEPTH - self.depth)
        return {
            "depth": F.lit(self.depth),
            "cell_x": F.expr(
                f"floor((longitude - {VALID_LOCATION_BOX.west}D) / {finest_grid.width}D) DIV {scale_factor}"
            ),
            "cell_y": F.expr(
                f"floor((latitude - {VALID_LOCATION_BOX.south}D) / {finest_grid.height}D) DIV {scale_factor}"
            ),
        }

    def centre(self) -> Column:
        latitude = f"{VALID_LOCATION_BOX.south}D + (cell_y + 0.5D) * {self.height}D"
        return unit_vector(
            latitude, f"{VALID_LOCATION_BOX.west}D + (cell_x + 0.5D) * {self.width}D"
        )


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    name_col: str,
    max_metres: float,
    max_candidates: int = MAX_CANDIDATES_PER_CELL,
) -> DataFrame:
    """Add the nearest site's ``name_col`` and great-circle ``distance_m`` to each point.

    Both inputs need ``latitude`` and ``longitude``, and rows without a valid location are excluded. Points with no
    site within ``max_metres`` are dropped. Ties are broken by the first name in code-point order.
    """
    max_radians = max_metres / EARTH_RADIUS_METRES
    position = unit_vector("latitude", "longitude")
    distinct_sites = (
        sites.filter(VALID_LOCATION_BOX.contains())
        .groupBy("latitude", "longitude")
        .agg(F.min(name_col).alias("name"))
    )
    site_index, dense_cells_by_depth = _build_spatial_index(
        distinct_sites.withColumn("site", position), max_radians, max_candidates
    )
    with_candidates = join_lookup(
        _assign_leaf_cells(
            points.filter(VALID_LOCATION_BOX.contains()),
            dense_cells_by_depth,
            max_radians,
        ),
        site_index,
        ["depth", *CELL_COLUMNS],
    )

    # Using offsets from the cell centre, the squared distance to a site is twice its score plus a term common to all sites.
    offsets = (f"_position.{axis} - _centre.{axis} AS _{axis}" for axis in "xyz")
    scores = "transform(_sites, site -> site.base - site.x * _x - site.y * _y - site.z * _z) AS _scores"
    scored = (
        with_candidates.withColumn("_position", position)
        .selectExpr("*", *offsets)
        .selectExpr("*", scores)
    )
    nearest_site = F.expr(
        "element_at(_sites, int(array_position(_scores, array_min(_scores))))"
    )
    distance = F.expr(
        f"{2 * EARTH_RADIUS_METRES}D * asin({_chord_distance_sql('_best.', '_')} / 2)"
    )
    return (
        with_columns_no_pushdown(scored, {"_best": nearest_site})
        .select(
            *points.columns,
            F.col("_best.name").alias(name_col),
            distance.alias("distance_m"),
        )
        .filter(F.col("distance_m") <= max_metres)
    )


def _chord_distance_sql(left_prefix: str, right_prefix: str) -> str:
    """Build SQL for the Euclidean distance between two vectors, given the prefixes of their x, y and z columns."""
    return (
        "sqrt("
        + " + ".join(
            f"({left_prefix}{axis} - {right_prefix}{axis}) * ({left_prefix}{axis} - {right_prefix}{axis})"
            for axis in "xyz"
        )
        + ")"
    )


def _build_spatial_index(
    sites: DataFrame, max_radians: float, max_candidates: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the candidate sites for every leaf cell, and the dense cells at each depth that has any."""
    parents = sites.withColumns(_Grid(max_radians).cell())
    offsets = product((-1, 0, 1), repeat=2)
    leaf_dfs, dense_cells_by_depth = [], []
    for depth in range(_MAX_DEPTH + 1):
        grid = _Grid(max_radians, depth)
        # Repartition before exploding: AQE cannot anticipate the extra rows when it coalesces small partitions.
        repartitioned = parents.repartition(
            sites.sparkSession.sparkContext.defaultParallelism, "name"
        )
        candidates = checkpoint(
            _prune_candidates(
                repartitioned.select(
                    "name", "site", F.inline(cells_at_offsets(offsets))
                ),
                grid,
            )
        )
        should_split = (F.col("count") > max_candidates) & F.lit(depth < _MAX_DEPTH)
        dense_cells = checkpoint(
            candidates.groupBy(*CELL_COLUMNS)
            .count()
            .filter(should_split)
            .select(*CELL_COLUMNS)
        )
        leaf_dfs.append(
            _collect_sites_per_cell(
                candidates.join(dense_cells, CELL_COLUMNS, "left_anti"), grid
            )
        )
        if dense_cells.isEmpty():
            break
        dense_cells_by_depth.append(dense_cells)
        parents = candidates.join(dense_cells, CELL_COLUMNS, "left_semi").withColumns(
            {axis: F.col(axis) * _SPLITS_PER_AXIS for axis in CELL_COLUMNS}
        )
        offsets = product(range(_SPLITS_PER_AXIS), repeat=2)
    return checkpoint(reduce(DataFrame.union, leaf_dfs)), dense_cells_by_depth


def _prune_candidates(candidates: DataFrame, grid: _Grid) -> DataFrame:
    """Drop candidates that are out of range of their cell or dominated by the site nearest its centre.

    A candidate is dominated, meaning farther from every point in the cell, if the plane bisecting the two sites is
    more than the cell radius from the centre.
    """
    with_centre = candidates.withColumn("centre", grid.centre())
    with_distance = with_columns_no_pushdown(
        with_centre, {"away": F.expr(_chord_distance_sql("centre.", "site."))}
    )
    sites_in_range = with_distance.filter(F.col("away") <= grid.reach + grid.radius)
    nearest_to_centre = sites_in_range.groupBy(*CELL_COLUMNS).agg(
        F.min("away").alias("least"),
        *(F.min_by(f"site.{axis}", "away").alias(f"rival_{axis}") for axis in "xyz"),
    )
    can_be_nearest = f"away * away - least * least <= {2 * grid.radius}D * {_chord_distance_sql('site.', 'rival_')}"
    return (
        join_lookup(sites_in_range, checkpoint(nearest_to_centre), CELL_COLUMNS)
        .filter(can_be_nearest)
        .select(*CELL_COLUMNS, "name", "site")
    )


def _collect_sites_per_cell(candidates: DataFrame, grid: _Grid) -> DataFrame:
    """Return each cell's ``_centre`` and its ``_sites``, sorted by name and stored as offsets from the centre."""
    offsets = ", ".join(f"site.{axis} - _centre.{axis} AS {axis}" for axis in "xyz")
    entry = f"struct(name, {offsets}, power({_chord_distance_sql('site.', '_centre.')}, 2) / 2 AS base)"
    return (
        candidates.withColumn("_centre", grid.centre())
        .withColumn("entry", F.expr(entry))
        .groupBy(*CELL_COLUMNS)
        .agg(F.sort_array(F.collect_list("entry")).alias("_sites"))
        .withColumns({"depth": F.lit(grid.depth), "_centre": grid.centre()})
    )


def _assign_leaf_cells(
    points: DataFrame, dense_cells_by_depth: list[DataFrame], max_radians: float
) -> DataFrame:
    """Add the ``depth`` and coordinates of the leaf cell that contains each point."""
    points_with_cell = points.withColumns(_Grid(max_radians).cell())
    for depth, dense_cells in enumerate(dense_cells_by_depth):
        dense_flags = dense_cells.withColumns(
            {"depth": F.lit(depth), "_crowded": F.lit(True)}
        )
        child_cell = _Grid(max_radians, depth + 1).cell()
        points_with_cell = (
            join_lookup(points_with_cell, dense_flags, list(child_cell), "left")
            .withColumns(
                {
                    key: F.when(F.col("_crowded"), value).otherwise(F.col(key))
                    for key, value in child_cell.items()
                }
            )
            .drop("_crowded")
        )
    return points_with_cell
