"""Imputation of missing grid cell values from neighbouring cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.session import checkpoint
from gridreach.spatial.squares import CELL_COLUMNS, cells_at_offsets

_SELF_OFFSETS = [(0, 0)]
_EDGE_NEIGHBOUR_OFFSETS = [(1, 0), (-1, 0), (0, 1), (0, -1)]


def fill_from_neighbours(cells: DataFrame, label_col: str, num_steps: int) -> DataFrame:
    """Iteratively fill each null ``value`` with the mean of the cell's non-null edge neighbours.

    Returns the cells with a non-null value and the ``step`` that set it (0 for original values). Each step is a single
    aggregation in which the most recently filled cells propagate their values to their neighbours.
    """
    input_cells = checkpoint(cells)
    state = input_cells.selectExpr(
        *CELL_COLUMNS, "value", "IF(value IS NULL, NULL, 0) AS step"
    )
    for step in range(1, num_steps + 1):
        targets = F.when(
            F.col("step") == step - 1,
            cells_at_offsets(_SELF_OFFSETS + _EDGE_NEIGHBOUR_OFFSETS),
        )
        exploded = state.select(
            "value",
            "step",
            F.posexplode_outer(targets.otherwise(cells_at_offsets(_SELF_OFFSETS))),
        )
        messages = exploded.selectExpr("col.*", "pos = 0 AS own", "value", "step")
        state = (
            messages.groupBy(*CELL_COLUMNS)
            .agg(
                F.expr("coalesce(max(IF(own, value, NULL)), avg(value)) AS value"),
                F.expr("min(IF(own, step, step + 1)) AS step"),
                F.expr("bool_or(own) AS is_cell"),
            )
            .filter("is_cell")
            .drop("is_cell")
        )
    return state.filter(F.col("value").isNotNull()).join(
        input_cells.select(*CELL_COLUMNS, label_col), CELL_COLUMNS
    )
