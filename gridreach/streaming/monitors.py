"""Streaming aggregations over incoming readings.

Uploads arrive up to a year late and must all be counted, so there is no watermark. The state is still small: one row
per week or per grid square. Each micro-batch upserts only the rows that it changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridreach.functions.values import utc_date
from gridreach.operators.readings import unpivot_by_operator, reading_month
from gridreach.plans.signal.placement import (
    RSRP_COLUMNS,
    load_squares,
    project_readings,
)
from gridreach.regions import REGION_BOX, Box
from gridreach.schemas import COORDINATES, MONTH, READING_KEY, measure_column
from gridreach.session import checkpoint
from gridreach.spatial.squares import join_points_to_squares
from gridreach.storage.batches import KeyedTable
from gridreach.storage.workspace import Workspace
from gridreach.streaming.arrivals import run_incremental_job

LATE_AFTER_DAYS = 90

# Sort columns that determine the latest reading: delivery time, with the reading key as a tiebreaker.
_RECENCY_ORDER = ["delivered_at", *READING_KEY]
_WEEKS_SCHEMA = (
    "week_start date, readings bigint, in_region bigint, undated bigint, late bigint"
)
_SQUARES_SCHEMA = (
    "plan_no string, operator string, measured bigint, mean_rsrp double, min_rsrp double, max_rsrp double,"
    " latest_rsrp double, latest_delivered_at timestamp"
)


def stream_delivery_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
) -> DataFrame:
    """Maintain counts of total, in-region, undated and late readings per delivery week.

    An upload is late if it is delivered more than 90 days after the start of its month. Out-of-order rows are still
    counted in their own delivery week.
    """
    workspace = Workspace(spark, out_dir)
    weekly_table = KeyedTable(
        spark, workspace.path("weekly_deliveries"), _WEEKS_SCHEMA, ["week_start"]
    )

    def create_writer(readings: DataFrame) -> DataStreamWriter:
        return create_upsert_writer(weekly_deliveries(readings, box), weekly_table)

    run_incremental_job(
        data_dir,
        "signal_readings",
        create_writer,
        workspace,
        [*COORDINATES, MONTH, "delivered_at"],
    )
    return weekly_table.read()


def stream_square_signal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of RSRP statistics and the latest RSRP value per grid square and operator.

    The latest value is determined by delivery time, not by arrival order in the stream.
    """
    workspace = Workspace(spark, out_dir)
    squares = checkpoint(load_squares(spark, data_dir).drop("ring"))
    table = KeyedTable(
        spark, workspace.path("square_signal"), _SQUARES_SCHEMA, ["plan_no", "operator"]
    )

    def create_writer(readings: DataFrame) -> DataStreamWriter:
        return create_upsert_writer(square_signal(readings, squares), table)

    run_incremental_job(
        data_dir,
        "signal_readings",
        create_writer,
        workspace,
        [*COORDINATES, *RSRP_COLUMNS, *_RECENCY_ORDER],
    )
    return table.read()


def weekly_deliveries(
    readings: DataFrame, box: Box = REGION_BOX, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count readings per delivery week, starting Monday 00:00 UTC. Accepts a streaming or batch DataFrame."""
    with_dates = readings.withColumns(
        {"day": utc_date(F.col("delivered_at")), "month": reading_month()}
    )
    return with_dates.groupBy(F.trunc("day", "week").alias("week_start")).agg(
        F.count("*").alias("readings"),
        F.count_if(box.contains()).alias("in_region"),
        F.count_if(F.col("month").isNull()).alias("undated"),
        F.count_if(F.datediff("day", "month") > late_after_days).alias("late"),
    )


def square_signal(readings: DataFrame, squares: DataFrame) -> DataFrame:
    """Aggregate valid RSRP values per grid square and operator, including the most recently delivered value.

    Accepts a streaming or batch DataFrame.
    """

    def build_stats_struct(name: str) -> Column:
        latest_sql = f"max(IF({name} IS NULL, NULL, struct({', '.join(_RECENCY_ORDER)}, {name} AS rsrp)))"
        stats_sql = f"count({name}) AS measured, avg({name}) AS mean, min({name}) AS min, max({name}) AS max"
        return F.expr(f"struct({stats_sql}, {latest_sql} AS latest) AS {name}")

    def get_operator_columns(operator: str) -> dict[str, Column]:
        stats = F.col(measure_column("rsrp", operator))
        stat_columns = {
            f"{statistic}_rsrp": stats[statistic]
            for statistic in ("mean", "min", "max")
        }
        latest_columns = {
            f"latest_{field}": stats["latest"][field]
            for field in ("rsrp", "delivered_at")
        }
        return {"measured": stats["measured"], **stat_columns, **latest_columns}

    joined = join_points_to_squares(
        project_readings(readings, RSRP_COLUMNS, *_RECENCY_ORDER), squares
    )
    square_stats = joined.groupBy("plan_no").agg(*map(build_stats_struct, RSRP_COLUMNS))
    return unpivot_by_operator(square_stats, ["plan_no"], get_operator_columns).filter(
        "measured > 0"
    )


def create_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Create a writer that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits state only when a micro-batch is evaluated, so force a replayed batch with a no-op write.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_id, batch_df)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
