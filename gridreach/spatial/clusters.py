"""Single-linkage clustering of points without enumerating all pairs of nearby points.

Points are assigned to grid cells small enough that any two points in a cell are linked, which reduces the problem to
finding links between nearby cells. Most cell pairs are resolved using their bounding boxes and one sample point each.
Of the remaining pairs, sparse ones are compared point by point, and dense ones are subdivided and checked again.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.operators.joins import join_lookup
from gridreach.session import checkpoint
from gridreach.spatial.components import (
    OTHER_CELL_COLUMNS,
    label_connected_components,
    forward_offsets,
)
from gridreach.spatial.squares import CELL_COLUMNS, position_to_cell, cells_at_offsets

# Two boxes are compared point by point only if that takes at most this many comparisons.
MAX_COMPARISONS = 4096
# Ratio of cell size to linkage distance: below 1/sqrt(2), and above 1/2 so that links span at most two cells.
_CELL_SIZE_RATIO = 0.7
_SPLITS_PER_AXIS = 4
_LINK_COLUMNS = [*CELL_COLUMNS, *OTHER_CELL_COLUMNS]


def cluster_points(
    points: DataFrame,
    label_col: str,
    max_distance: float,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Add a ``cluster`` column holding the minimum ``label_col`` value in each point's cluster.

    Points within ``max_distance`` of each other are linked, and clusters are the connected components of those links.
    Each point must have planar coordinates ``x`` and ``y`` and a unique label.
    """
    points_with_cell = checkpoint(
        points.withColumns(position_to_cell("x", "y", max_distance * _CELL_SIZE_RATIO))
    )
    cells = points_with_cell.groupBy(*CELL_COLUMNS).agg(
        F.min(label_col).alias(label_col)
    )
    links = _find_cell_links(
        points_with_cell.select("x", "y").distinct(), max_distance, max_comparisons
    )
    clusters = label_connected_components(cells, links, label_col).select(
        *CELL_COLUMNS, F.col("component").alias("cluster")
    )
    return join_lookup(points_with_cell, clusters, CELL_COLUMNS).drop(*CELL_COLUMNS)


def _find_cell_links(
    positions: DataFrame, max_distance: float, max_comparisons: int
) -> DataFrame:
    """Return the cell pairs in which a point in one cell is within ``max_distance`` of a point in the other."""
    axis_gaps = (
        f"greatest(a.{axis}min - b.{axis}max, b.{axis}min - a.{axis}max, 0)"
        for axis in "xy"
    )
    bounds_in_range = _is_within_distance(max_distance, *axis_gaps)
    samples_in_range = _is_within_distance(
        max_distance, "a.sample.x - b.sample.x", "a.sample.y - b.sample.y"
    )
    is_dense = F.expr(f"double(a.points) * b.points > {max_comparisons}")

    pairs = _find_nearby_cell_pairs(positions, max_distance * _CELL_SIZE_RATIO)
    link_dfs = []
    for depth in count():
        box_size = max_distance * _CELL_SIZE_RATIO / _SPLITS_PER_AXIS**depth
        pairs = checkpoint(pairs.filter(bounds_in_range))
        confirmed_links = pairs.filter(samples_in_range).select(_LINK_COLUMNS)
        unresolved_pairs = pairs.join(confirmed_links, _LINK_COLUMNS, "left_anti")
        link_dfs += [
            confirmed_links,
            _compare_points(
                unresolved_pairs.filter(~is_dense), positions, box_size, max_distance
            ),
        ]
        if unresolved_pairs.filter(is_dense).isEmpty():
            break
        pairs = _subdivide_box_pairs(
            unresolved_pairs.filter(is_dense), positions, box_size
        )
    return reduce(DataFrame.union, link_dfs).distinct()


def _find_nearby_cell_pairs(positions: DataFrame, cell_size: float) -> DataFrame:
    """Return each pair of non-empty cells at most two cells apart, with their box summaries ``a`` and ``b``."""
    cells = _summarize_boxes(positions, cell_size).select("box", "box.id.*")
    neighbours = cells.select(
        "*", F.inline(cells_at_offsets(forward_offsets(2))).alias(*OTHER_CELL_COLUMNS)
    )
    return neighbours.withColumnRenamed("box", "a").join(
        cells.toDF("b", *OTHER_CELL_COLUMNS), OTHER_CELL_COLUMNS
    )


def _compare_points(
    pairs: DataFrame, positions: DataFrame, box_size: float, max_distance: float
) -> DataFrame:
    """Return the cell links for box pairs where a point in one box is within ``max_distance`` of a point in the other."""
    box_points = positions.select(_box_id(box_size), F.struct("x", "y"))
    join_condition = F.expr("b.id = box_q") & _is_within_distance(
        max_distance, "p.x - q.x", "p.y - q.y"
    )
    left_points = pairs.join(box_points.toDF("box_p", "p"), F.expr("a.id = box_p"))
    return left_points.join(
        box_points.toDF("box_q", "q"), join_condition, "left_semi"
    ).select(_LINK_COLUMNS)


def _subdivide_box_pairs(
    pairs: DataFrame, positions: DataFrame, box_size: float
) -> DataFrame:
    """Expand each box pair into at most 256 pairs of child boxes."""
    child_boxes = _summarize_boxes(positions, box_size / _SPLITS_PER_AXIS).select(
        "box", _box_id(box_size, "box.sample.x", "box.sample.y")
    )
    return (
        pairs.selectExpr(*_LINK_COLUMNS, "a.id AS outer_a", "b.id AS outer_b")
        .join(child_boxes.toDF("a", "outer_a"), "outer_a")
        .join(child_boxes.toDF("b", "outer_b"), "outer_b")
        .select(*_LINK_COLUMNS, "a", "b")
    )


def _is_within_distance(max_distance: float, dx: str, dy: str) -> Column:
    return F.expr(f"({dx}) * ({dx}) + ({dy}) * ({dy}) <= {max_distance**2}D")


def _box_id(box_size: float, x_col: str = "x", y_col: str = "y") -> Column:
    return F.struct(
        *(
            column.alias(name)
            for name, column in position_to_cell(x_col, y_col, box_size).items()
        )
    ).alias("id")


def _summarize_boxes(positions: DataFrame, box_size: float) -> DataFrame:
    """Return one ``box`` struct per non-empty box, with its id, point count, bounds and a sample point."""
    bounds = [
        F.expr(f"{agg_func}({axis}) AS {axis}{agg_func}")
        for axis in "xy"
        for agg_func in ("min", "max")
    ]
    boxes = positions.groupBy(_box_id(box_size)).agg(
        F.count("*").alias("points"), F.min(F.struct("x", "y")).alias("sample"), *bounds
    )
    return boxes.select(F.struct("*").alias("box"))
