"""Decoding and spatial joins for the 1 km squares of the national grid.

The squares are axis-aligned on whole kilometres, so a point's square can be computed from its coordinates. This turns
a point-in-polygon join, which Spark would plan as a nested loop, into an equi-join on ``cell_x`` and ``cell_y``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.functions.wkb import read_outline
from gridreach.operators.joins import broadcast_if_small, join_lookup

SQUARE_METRES = 1000
CELL_COLUMNS = ["cell_x", "cell_y"]
BOUNDS_COLUMNS = ["xmin", "ymin", "xmax", "ymax"]
# A closed ring around a square, anticlockwise from its south-west corner.
RING_CORNERS = [
    ("xmin", "ymin"),
    ("xmax", "ymin"),
    ("xmax", "ymax"),
    ("xmin", "ymax"),
    ("xmin", "ymin"),
]


def decode_squares(grid: DataFrame, tile: str | None = None) -> DataFrame:
    """Decode hex WKB ``shape`` values, returning ``plan_no``, bounds in metres and ``ring``, optionally for one tile."""
    filtered = grid if tile is None else grid.filter(F.col("plan_no").startswith(tile))
    decoded = filtered.select("plan_no", read_outline(F.unhex("shape")).alias("ring"))
    return decoded.selectExpr(
        "plan_no",
        *(f"array_{bound[1:]}(ring.{bound[0]}) AS {bound}" for bound in BOUNDS_COLUMNS),
        "ring",
    )


def position_to_cell(
    x_col: str, y_col: str, cell_size: float = SQUARE_METRES
) -> dict[str, Column]:
    """Return ``cell_x`` and ``cell_y`` expressions for the grid cell that contains a position."""
    return {
        "cell_x": F.expr(f"floor({x_col} / {cell_size}D)"),
        "cell_y": F.expr(f"floor({y_col} / {cell_size}D)"),
    }


def cells_at_offsets(offsets: Iterable[tuple[int, int]]) -> Column:
    """Return an array of the cells at the given offsets from each row's cell."""
    cells = ", ".join(
        f"struct(cell_x + {dx} AS cell_x, cell_y + {dy} AS cell_y)"
        for dx, dy in offsets
    )
    return F.expr(f"array({cells})")


def with_square_cell(squares: DataFrame) -> DataFrame:
    """Add ``cell_x`` and ``cell_y`` to decoded squares."""
    return squares.withColumns(position_to_cell("xmin", "ymin"))


def with_cell(points: DataFrame) -> DataFrame:
    """Add the 1 km cell that contains each ``easting`` and ``northing``. ``cell_x`` is null on a cell boundary."""
    is_on_boundary = (
        f"easting = cell_x * {SQUARE_METRES}D OR northing = cell_y * {SQUARE_METRES}D"
    )
    points_with_cell = points.withColumns(position_to_cell("easting", "northing"))
    return points_with_cell.withColumn(
        "cell_x", F.expr(f"IF({is_on_boundary}, NULL, cell_x)")
    )


def join_points_to_squares(
    points: DataFrame, squares: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the cell and ``plan_no`` of the square that strictly contains each ``easting`` and ``northing``.

    Points on a boundary, outside the squares or without coordinates are dropped, or get a null ``plan_no`` in a left
    join.
    """
    lookup = with_square_cell(squares).select(*CELL_COLUMNS, "plan_no")
    if points.isStreaming:
        return with_cell(points).join(broadcast_if_small(lookup), CELL_COLUMNS, how)
    return join_lookup(with_cell(points), lookup, CELL_COLUMNS, how)
