"""Point-in-polygon spatial join.

Each polygon is indexed by thin horizontal strips that store only the edges intersecting them. A point is equi-joined
to the strips at its y coordinate and tested against those edges instead of the full polygon boundary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.functions.values import finite_or_null
from gridreach.operators.joins import join_lookup
from gridreach.session import checkpoint

STRIP_DEGREES = 1 / 512


def join_points_to_polygons(
    points: DataFrame,
    polygons: DataFrame,
    key_col: str,
    x_col: str = "longitude",
    y_col: str = "latitude",
    strip_height: float = STRIP_DEGREES,
) -> DataFrame:
    """Return one row per point and polygon that strictly contains it, with the polygon's ``key_col`` added.

    ``polygons`` has the key column and ``rings``, which holds all exterior and interior rings as arrays of (x, y).
    Points in a hole, on a boundary or without finite coordinates are treated as outside.
    """
    strip_index = checkpoint(_build_strip_index(polygons, key_col, strip_height))

    # Ray casting: a point is inside if an eastward ray crosses an odd number of edges. Points on an edge yield null.
    cross_product = f"((edge.x2 - edge.x1) * ({y_col} - edge.y1) - (edge.y2 - edge.y1) * ({x_col} - edge.x1))"
    parity_update = f"""CASE
        WHEN {y_col} < edge.y1 OR {y_col} > edge.y2 THEN odd
        WHEN {cross_product} > 0 THEN odd != ({y_col} < edge.y2)
        WHEN {x_col} BETWEEN least(edge.x1, edge.x2) AND greatest(edge.x1, edge.x2) AND {cross_product} = 0 THEN NULL
        ELSE odd END"""
    is_inside = f"aggregate(_edges, false, (odd, edge) -> {parity_update})"
    return (
        join_lookup(
            points.withColumn(
                "_strip", F.floor(finite_or_null(F.col(y_col)) / strip_height)
            ),
            strip_index,
            ["_strip"],
        )
        .filter(f"{x_col} > _west AND {x_col} < _east AND {is_inside}")
        .drop("_strip", "_west", "_east", "_edges")
    )


def _build_strip_index(
    polygons: DataFrame, key_col: str, strip_height: float
) -> DataFrame:
    """Collect the intersecting edges, oriented upwards, and their x bounds for each polygon and strip."""
    return (
        polygons.select(key_col, F.explode_outer("rings").alias("ring"))
        .selectExpr(
            key_col,
            "explode(transform(ring, (vertex, place) -> struct(vertex AS a, get(ring, place + 1) AS b)))",
        )
        .filter("col.b IS NOT NULL")
        .selectExpr(
            key_col,
            "IF(col.a.y <= col.b.y, col.a, col.b) AS low",
            "IF(col.a.y <= col.b.y, col.b, col.a) AS high",
        )
        .selectExpr(
            key_col,
            "struct(low.x AS x1, low.y AS y1, high.x AS x2, high.y AS y2) AS edge",
            f"explode(sequence(floor(low.y / {strip_height}D), floor(high.y / {strip_height}D))) AS _strip",
        )
        .groupBy(key_col, "_strip")
        .agg(
            F.expr("min(least(edge.x1, edge.x2)) AS _west"),
            F.expr("max(greatest(edge.x1, edge.x2)) AS _east"),
            F.expr("collect_list(edge) AS _edges"),
        )
    )
