"""Incremental refresh of the map layer as new readings arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.functions.values import utc_date
from gridreach.operators.joins import join_lookup
from gridreach.operators.quantiles import group_medians
from gridreach.plans.signal.placement import load_squares, project_readings
from gridreach.regions import REGION_BOX, REGION_TILE, Box
from gridreach.schemas import to_ddl, measure_columns
from gridreach.session import checkpoint
from gridreach.sources.datasets import load, resolve_dataset_path
from gridreach.spatial.squares import join_points_to_squares
from gridreach.storage.batches import BatchFolder, KeyedTable
from gridreach.storage.intake import IncrementalIngest
from gridreach.storage.workspace import Workspace

_MEASURE_COLUMNS = measure_columns("rssi", "sinr")
_MEDIANS_SCHEMA = {
    "plan_no": "string",
    "readings": "bigint",
    "last_batch": "int",
    **dict.fromkeys(_MEASURE_COLUMNS, "double"),
}
# Value counts are partitioned into blocks of 20 by 20 squares.
_BLOCK_EXPR = "concat(cell_x DIV 20, '_', cell_y DIV 20) AS block"
_YEARS_PER_RUN = 10_000


class IncrementalMedianGrid:
    """Maintains exact per-square medians incrementally from numbered batches.

    Medians cannot be merged, but value counts can. Each batch writes its counts partitioned by block of squares, and
    reads historical counts only from the affected partitions.
    """

    def __init__(self, workspace: Workspace, squares: DataFrame) -> None:
        self._squares = checkpoint(squares.drop("ring"))
        self._counts = BatchFolder(workspace.spark, workspace.path("square_counts"))
        self.medians = KeyedTable(
            workspace.spark,
            workspace.path("square_medians"),
            to_ddl(_MEDIANS_SCHEMA),
            ["plan_no"],
        )

    def placed(self, readings: DataFrame) -> DataFrame:
        """Inner join readings to squares and return the square name, block, UTC delivery year and valid measures."""
        points = project_readings(
            readings,
            _MEASURE_COLUMNS,
            F.year(utc_date(F.col("delivered_at"))).alias("year"),
        )
        return join_points_to_squares(points, self._squares).selectExpr(
            "plan_no", _BLOCK_EXPR, "year", *_MEASURE_COLUMNS
        )

    def apply(self, batch_id: int, gridded_readings: DataFrame) -> None:
        """Idempotently apply a batch of readings from ``placed``. Retrying a partially failed batch completes it."""
        if not self.medians.accepts(batch_id):
            return
        values = gridded_readings.select(
            "plan_no",
            "block",
            "year",
            F.posexplode(F.array(*_MEASURE_COLUMNS)).alias("measure", "value"),
        )
        counts = values.groupBy(*values.columns).count()
        self._counts.append(
            batch_id, counts.hint("rebalance", "block"), partition_by="block"
        )

        stored_counts = self._counts.read(counts.schema)
        affected_squares = checkpoint(
            stored_counts.filter(F.col("batch") == batch_id)
            .select("plan_no", "block")
            .distinct()
        )
        pruned_counts = stored_counts.filter(
            F.col("block").isin(affected_squares.agg(F.collect_set("block")).first()[0])
        )
        history = join_lookup(
            pruned_counts, affected_squares.select("plan_no"), ["plan_no"], "left_semi"
        )
        aggregates = [
            F.sum("count").alias("readings"),
            F.max("year").alias("last_batch"),
        ]
        by_measure = group_medians(
            history, ["plan_no", "measure"], ["value"], *aggregates, weight="count"
        )
        medians = (
            F.expr(f"max(IF(measure = {index}, value, NULL)) AS {name}")
            for index, name in enumerate(_MEASURE_COLUMNS)
        )
        self.medians.upsert(
            batch_id,
            by_measure.groupBy("plan_no", "readings", "last_batch").agg(*medians),
        )


def incremental_grid_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
    tile: str = REGION_TILE,
) -> DataFrame:
    """Update the stored grid medians from new readings, one batch per delivery year, upserting only affected squares.

    Each run ingests all rows added since the previous run, regardless of their delivery year.
    """
    workspace = Workspace(spark, out_dir)
    dataset_args = (spark, data_dir, "signal_readings")
    grid = IncrementalMedianGrid(workspace, load_squares(spark, data_dir, tile))
    ingest = IncrementalIngest(spark, workspace.path("readings"))
    schema = ingest.take(
        resolve_dataset_path(*dataset_args),
        partial(load, *dataset_args),
        lambda df: grid.placed(df.filter(box.contains())),
        F.col("year"),
    )
    # Delivery is at-least-once: replay the last batch, as would happen after a restart.
    batches = ingest.parts()
    for run_id, year, path in [*batches, *batches[-1:]]:
        grid.apply(
            run_id * _YEARS_PER_RUN + year, spark.read.schema(schema).parquet(path)
        )
    return grid.medians.read()
