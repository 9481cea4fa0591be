"""Connected components of linked grid cells.

Links connect nearby cells, so most fall within a single grid tile and are resolved per tile in the first pass. Links
that cross tile boundaries are resolved in later passes, each of which merges the existing components using tiles
sixteen times as wide. A task processes only the links in one small tile, or the boundary links inside one larger tile.
The number of passes depends on the grid extent (three for a country in kilometre cells), not on the graph diameter.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.session import checkpoint
from gridreach.spatial.squares import CELL_COLUMNS, cells_at_offsets

OTHER_CELL_COLUMNS = ["other_x", "other_y"]

# Tiles are 2^6 cells wide in the first pass, and grow by a factor of 2^4 in each later pass.
_FIRST_TILE_BITS = 6
_TILE_BITS_STEP = 4


def forward_offsets(distance: int) -> list[tuple[int, int]]:
    """Return the cell offsets within ``distance`` on both axes, keeping only one of each symmetric pair."""
    offset_range = range(-distance, distance + 1)
    return [(dx, dy) for dx in offset_range for dy in offset_range if (dx, dy) > (0, 0)]


def build_neighbour_links(
    cells: DataFrame, keys: Sequence[str] = (), distance: int = 1
) -> DataFrame:
    """Link each cell to its neighbouring grid positions. At the default distance, these share an edge or a corner."""
    return cells.select(
        *keys,
        *CELL_COLUMNS,
        F.inline(cells_at_offsets(forward_offsets(distance))).alias(
            *OTHER_CELL_COLUMNS
        ),
    )


def label_connected_components(
    cells: DataFrame, links: DataFrame, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``component`` column holding the minimum ``label_col`` value in each cell's connected component.

    Each ``keys`` group is an independent grid in which cells and labels must be unique. ``links`` has the keys,
    ``CELL_COLUMNS`` and ``OTHER_CELL_COLUMNS``. Links with an endpoint missing from ``cells`` are ignored.
    """
    labelled_cells = checkpoint(cells.withColumn("component", F.col(label_col)))
    # Both endpoints of a link share a tile once the tile spans the highest bit in which their coordinates differ.
    differing_bits = "length(bin((cell_x ^ other_x) | (cell_y ^ other_y)))"
    pass_index = f"greatest(ceil(({differing_bits} - {_FIRST_TILE_BITS}) / {_TILE_BITS_STEP}), 0)"
    tile_bits = F.expr(f"int({_FIRST_TILE_BITS} + {_TILE_BITS_STEP} * {pass_index})")
    valid_links = checkpoint(
        _with_endpoint_components(links, labelled_cells, keys).withColumn(
            "tile_bits", tile_bits
        )
    )

    bits_per_pass = sorted(valid_links.agg(F.collect_set("tile_bits")).first()[0])
    for bits in bits_per_pass:
        edges = valid_links.filter(F.col("tile_bits") == bits)
        if bits != bits_per_pass[0]:
            edges = _with_endpoint_components(edges, labelled_cells, keys)
        tile_cols = [
            F.expr(f"IF({bits} < 64, shiftright({axis}, {bits}), 0) AS {axis}")
            for axis in CELL_COLUMNS
        ]
        component_mapping = (
            edges.select(*keys, *tile_cols, "component", "other")
            .groupBy(*keys, *CELL_COLUMNS)
            .applyInArrow(
                _merge_components, edges.select(*keys, "component", "other").schema
            )
        )
        joined = labelled_cells.join(component_mapping, [*keys, "component"], "left")
        labelled_cells = checkpoint(
            joined.withColumn("component", F.coalesce("other", "component")).drop(
                "other"
            )
        )
    return labelled_cells.select(*cells.columns, "component")


def _with_endpoint_components(
    links: DataFrame, labelled_cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the current components of each link's two endpoints as ``component`` and ``other``."""
    src_cells = labelled_cells.select(*keys, *CELL_COLUMNS, "component")
    dst_cells = src_cells.toDF(*keys, *OTHER_CELL_COLUMNS, "other")
    return (
        links.select(*keys, *CELL_COLUMNS, *OTHER_CELL_COLUMNS)
        .join(dst_cells, [*keys, *OTHER_CELL_COLUMNS])
        .join(src_cells, [*keys, *CELL_COLUMNS])
    )


def _merge_components(edges: pa.Table) -> pa.Table:
    """Run union-find on one tile's edges and map each merged ``component`` to its root, ``other``."""
    parent = {}

    def find_root(node: object) -> object:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for endpoints in zip(
        edges["component"].to_pylist(), edges["other"].to_pylist(), strict=True
    ):
        min_root, max_root = sorted(map(find_root, endpoints))
        if min_root != max_root:
            parent[max_root] = min_root

    merged_labels = list(parent)
    label_type = edges["component"].type
    keys = edges.drop_columns([*CELL_COLUMNS, "component", "other"]).slice(
        0, len(merged_labels)
    )
    component_mapping = {
        "component": pa.array(merged_labels, label_type),
        "other": pa.array(map(find_root, merged_labels), label_type),
    }
    return pa.table(
        {**dict(zip(keys.column_names, keys.columns, strict=True)), **component_mapping}
    )
