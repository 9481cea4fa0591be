"""Parquet tables written in numbered batches with exactly-once semantics."""

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridreach.operators.columns import empty_frame
from gridreach.operators.ranking import last_per_key
from gridreach.storage import files


@dataclass(frozen=True)
class BatchFolder:
    """A folder of ``batch=N`` partitions. Each is published atomically, so it also serves as its own commit marker."""

    spark: SparkSession
    path: str

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        matches = (
            re.fullmatch(r"batch=([0-9]+)", name)
            for name in files.list_children(self.spark, self.path)
        )
        return sorted(int(match[1]) for match in matches if match)

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def path_of(self, batch_id: int) -> str:
        """Return the path that a batch is committed to."""
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return files.exists(self.spark, self.path_of(batch_id))

    def committing(self, batch_id: int) -> AbstractContextManager[str]:
        """Return a context manager that yields a staging path and commits it as the batch on success."""
        return files.publishing(self.spark, self.path_of(batch_id), replace=False)

    def append(
        self, batch_id: int, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Commit ``df`` as a batch unless already committed. The folder can be read as a single Parquet table."""
        if not self.has(batch_id):
            with self.committing(batch_id) as staging_path:
                df.write.parquet(staging_path, partitionBy=partition_by)

    def read(self, schema: StructType) -> DataFrame:
        """Read all committed batches with the given schema, plus a ``batch`` column."""
        schema_with_batch = StructType(list(schema)).add("batch", "long")
        if not self.batches():
            return empty_frame(self.spark, schema_with_batch)
        return self.spark.read.schema(schema_with_batch).parquet(self.path)

    def read_part(
        self, subfolder: str, schema: StructType, batch_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read one ``subfolder`` from multi-table batches (all by default), adding a ``batch`` column."""
        paths = [
            f"{self.path_of(batch_id)}/{subfolder}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return empty_frame(
                self.spark, StructType(list(schema)).add("batch", "long")
            )
        batch_id = F.regexp_extract(
            "_metadata.file_path", f".*/batch=([0-9]+)/{subfolder}/", 1
        ).cast("long")
        return (
            self.spark.read.schema(schema)
            .parquet(*paths, recursiveFileLookup=True)
            .withColumn("batch", batch_id)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only the rows it changes.

    Reads return the latest row per key from the last snapshot and subsequent changes. A new snapshot is written
    after every ``snapshot_every`` batches, so read cost does not grow with the table's history.
    Rows are hash-partitioned by key into ``buckets`` folders, so key lookups scan only the matching partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        snapshot_every: int = 16,
        buckets: int = 1,
    ) -> None:
        self._changes = BatchFolder(spark, f"{path}/changes")
        self._snapshots = BatchFolder(spark, f"{path}/snapshots")
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _deleted boolean, key_bucket int"
        )
        self._columns = self._stored_schema.names[:-2]
        self._bucket = F.pmod(
            F.hash(*(F.col(key).cast("string") for key in keys)), F.lit(buckets)
        )
        self._keys = keys
        self._snapshot_every = snapshot_every

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been applied."""
        return self._changes.has(batch_id)

    def accepts(self, batch_id: int) -> bool:
        """Return whether a batch has yet to be applied. Raise ``ValueError`` if an unapplied batch is out of order."""
        applied_ids = self._changes.batches()
        if applied_ids and batch_id < applied_ids[-1] and batch_id not in applied_ids:
            raise ValueError(
                f"Batch {batch_id} cannot be applied after batch {applied_ids[-1]}."
            )
        return batch_id not in applied_ids

    def upsert(
        self, batch_id: int, df: DataFrame, *, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete the keys of rows matching ``delete_where``.

        Batches must arrive in ascending order. Replaying a batch is a no-op.
        """
        if not self.accepts(batch_id):
            return
        self._write(
            self._changes,
            batch_id,
            df,
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True),
        )
        snapshot_id = max(self._snapshots.batches(), default=-1)
        if (
            sum(committed_id > snapshot_id for committed_id in self._changes.batches())
            >= self._snapshot_every
        ):
            self._write(self._snapshots, batch_id, self.read(), F.lit(False))

    def read(
        self, *, before: int | None = None, keys_in: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state ``before`` a batch, optionally filtered to the given keys."""
        end_batch_id = self._changes.next_batch() if before is None else before
        snapshot_id = max(
            (
                committed_id
                for committed_id in self._snapshots.batches()
                if committed_id < end_batch_id
            ),
            default=-1,
        )
        versions = self._changes.read(self._stored_schema).filter(
            F.col("batch").between(snapshot_id + 1, end_batch_id - 1)
        )
        if snapshot_id >= 0:
            versions = versions.union(
                self._snapshots.read(self._stored_schema).filter(
                    F.col("batch") == snapshot_id
                )
            )
        if keys_in is not None:
            bucket_filter = F.col("key_bucket").isin(
                keys_in.agg(F.collect_set(self._bucket)).first()[0]
            )
            versions = versions.filter(bucket_filter).join(
                keys_in.select(self._keys), self._keys, "left_semi"
            )
        return (
            last_per_key(versions, self._keys, ["batch"])
            .filter(~F.col("_deleted"))
            .select(self._columns)
        )

    def _write(
        self, folder: BatchFolder, batch_id: int, df: DataFrame, is_deleted: Column
    ) -> None:
        output_df = df.withColumns(
            {"_deleted": is_deleted, "key_bucket": self._bucket}
        ).to(self._stored_schema)
        folder.append(batch_id, output_df, partition_by="key_bucket")
