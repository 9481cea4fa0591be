"""Commit log for stores that ingest whole files and reprocess them when they change."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridreach.operators.joins import join_lookup
from gridreach.operators.ranking import last_per_key
from gridreach.session import checkpoint
from gridreach.storage import files
from gridreach.storage.batches import BatchFolder


class CommitLog:
    """A log of multi-table batches that tracks inputs by ``key`` and ``version``.

    Each batch's ``progress`` table records its inputs and their outcomes. A batch is committed by one atomic rename, so
    an input is marked as processed exactly when its rows become visible. An input's latest batch supersedes the others.
    """

    PROGRESS = "progress"

    def __init__(
        self, spark: SparkSession, path: str, key: str, outcome_ddl: str
    ) -> None:
        self._spark = spark
        self._batches = BatchFolder(spark, path)
        self._progress = StructType.fromDDL(f"{key}, version bigint, {outcome_ddl}")
        self._key = self._progress.names[0]

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return any(
            self._has(batch_id, self.PROGRESS)
            for batch_id in self._batches.batches()[:1]
        )

    def outcomes(self) -> DataFrame:
        """Return each input's latest version and outcome, and the ``batch`` that holds its rows."""
        return last_per_key(
            self._batches.read_part(self.PROGRESS, self._progress),
            [self._key],
            ["batch"],
        )

    def due(self, inputs: DataFrame) -> DataFrame:
        """Return the inputs that are new or whose version differs from the last one processed."""
        return inputs.join(self.outcomes(), [self._key, "version"], "left_anti")

    @contextmanager
    def committing(self) -> Iterator[Callable[..., DataFrame]]:
        """Yield a function that writes a table to the next batch and reads it back. Callers must write ``progress``."""
        with self._batches.committing(self._batches.next_batch()) as batch_dir:

            def write_table(
                table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
            ) -> DataFrame:
                df.write.parquet(
                    f"{batch_dir}/{table_name}", partitionBy=list(partition_by) or None
                )
                return self._spark.read.schema(df.schema).parquet(
                    f"{batch_dir}/{table_name}"
                )

            yield write_table

    def current(self, table_name: str, where: str = "true") -> list[DataFrame]:
        """Return one DataFrame per batch for ``table_name``, excluding rows superseded by a later batch.

        Schemas may differ between batches. Only batches with a current input matching the ``where`` predicate are read.
        """
        inputs = checkpoint(self.outcomes().filter(where).select(self._key, "batch"))
        return [
            join_lookup(
                self._spark.read.parquet(
                    f"{self._batches.path_of(batch_id)}/{table_name}"
                ),
                inputs.filter(F.col("batch") == batch_id).select(self._key),
                [self._key],
                "left_semi",
            )
            for batch_id in sorted(inputs.agg(F.collect_set("batch")).first()[0])
        ]

    def _has(self, batch_id: int, table_name: str) -> bool:
        return files.exists(
            self._spark, f"{self._batches.path_of(batch_id)}/{table_name}"
        )
