"""Run streaming jobs incrementally over the available data.

A directory of raw files is streamed directly: each run processes the files added since the previous run. The files of
a Parquet table may also be rewritten, which would make a file stream miss or duplicate rows. For these tables, each run
stages the new rows and feeds them to the same job in a few micro-batches.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridreach.session import SHUFFLE_PARTITIONS, overridden, shuffle_partitions
from gridreach.sources.datasets import load, resolve_dataset_path, table_path
from gridreach.storage.intake import IncrementalIngest
from gridreach.storage.workspace import Workspace

# Builds a ready-to-start writer from a streaming DataFrame. Set your own trigger on it to run the job continuously.
StreamJob = Callable[[DataFrame], DataStreamWriter]

DELIVERIES_PER_RUN = 3


def run_incremental_job(
    data_dir: str,
    dataset: str,
    job: StreamJob,
    workspace: Workspace,
    columns: Sequence[str] = ("*",),
) -> None:
    """Run a job on the given columns of a dataset's unprocessed rows. An interrupted run resumes where it stopped."""
    spark = workspace.spark
    if (path := resolve_dataset_path(spark, data_dir, dataset)) != table_path(
        data_dir, dataset
    ):
        run_until_caught_up(
            job(load(spark, data_dir, dataset, streaming=True).select(*columns)),
            workspace,
        )
        return
    ingest = IncrementalIngest(spark, workspace.path("deliveries"))
    partition_expr = F.monotonically_increasing_id() % DELIVERIES_PER_RUN
    schema = ingest.take(
        path,
        partial(load, spark, data_dir, dataset),
        lambda df: df.select(*columns),
        partition_expr,
    )
    writer = job(ingest.stream(schema))
    pending_partitions = ingest.parts()
    for _, _, partition_path in pending_partitions:
        ingest.land(partition_path)
        run_until_caught_up(writer, workspace)
    if not pending_partitions:
        run_until_caught_up(writer, workspace)


def run_until_caught_up(writer: DataStreamWriter, workspace: Workspace) -> None:
    """Start a query from the workspace's checkpoint and block until it has processed all available data."""
    spark = workspace.spark
    # Cap the state store partitions: the aggregated state is small, and each partition writes files every micro-batch.
    state_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    with overridden(spark, SHUFFLE_PARTITIONS, state_partitions):
        query = (
            writer.option("checkpointLocation", workspace.path("progress"))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
