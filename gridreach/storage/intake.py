"""Incremental ingestion of an append-only table, with exactly-once semantics across job runs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridreach.session import checkpoint
from gridreach.storage import files
from gridreach.storage.batches import BatchFolder


class IncrementalIngest:
    """Stores ingested rows as one batch per run that found new data, partitioned into ``part=N`` directories.

    Each batch also records a manifest of the table's files. If files have only been added, just those are read. If any
    was rewritten, e.g. by compaction, the new rows are the multiset difference between the table and the ingested rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._batches = BatchFolder(spark, path)

    def take(
        self,
        path: str,
        read_table: Callable[[], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        partition_expr: Column,
    ) -> StructType:
        """Transform the new rows of the table at ``path``, stage them in partitions, and return their schema.

        Files are listed before ``read_table`` is called, so a file that arrives in between is deferred to the next run.
        """
        current_files = checkpoint(
            files.list_files(self._spark, path).select(
                files.file_version().alias("version")
            )
        )
        known_files = self._batches.read_part(
            "files", current_files.schema, self._batches.batches()[-1:]
        ).drop("batch")
        has_rewrites = not known_files.subtract(current_files).isEmpty()
        versions = [
            row.version
            for row in (
                current_files if has_rewrites else current_files.subtract(known_files)
            ).collect()
        ]
        df = transform(read_table().filter(files.file_version().isin(versions)))
        if has_rewrites:
            df = _find_new_rows(
                df, self._batches.read_part("rows", df.schema).drop("batch"), path
            )
        elif not versions:
            return df.schema
        with self._batches.committing(self._batches.next_batch()) as batch_dir:
            df.withColumn("part", partition_expr).write.parquet(
                f"{batch_dir}/rows", partitionBy="part"
            )
            current_files.write.parquet(f"{batch_dir}/files")
        return df.schema

    def parts(self) -> list[tuple[int, int, str]]:
        """Return sorted (batch ID, partition number, path) tuples for partitions not yet published to the stream."""
        data_dirs = {
            batch_id: f"{self._batches.path_of(batch_id)}/rows"
            for batch_id in self._batches.batches()
        }
        return sorted(
            (batch_id, int(name.removeprefix("part=")), f"{data_dir}/{name}")
            for batch_id, data_dir in data_dirs.items()
            for name in files.list_children(self._spark, data_dir)
            if name.startswith("part=")
        )

    def land(self, partition_path: str) -> None:
        """Publish a staged partition to the stream by renaming its directory."""
        files.move(
            self._spark,
            partition_path,
            "/landed-".join(partition_path.rsplit("/part=", 1)),
        )

    def stream(self, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame over the published partitions."""
        pattern = f"{files.escape_glob(self._batches.path)}/batch=*/rows/landed-*"
        return (
            files.create_file_stream_reader(self._spark).schema(schema).parquet(pattern)
        )


def _find_new_rows(
    source_df: DataFrame, ingested_df: DataFrame, table_path: str
) -> DataFrame:
    if not ingested_df.exceptAll(source_df).isEmpty():
        raise ValueError(
            f"{table_path} has lost or changed rows that were taken in. Start a new output folder."
        )
    return source_df.exceptAll(ingested_df)
