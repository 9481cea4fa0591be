"""Output directory management for jobs."""

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridreach.session import new_checkpoint_path
from gridreach.storage import files
from gridreach.storage.catalog import Database

log = logging.getLogger(__name__)


class Workspace:
    """Holds a job's Parquet outputs, named tables, exports and reports.

    If ``out_dir`` is omitted, a new directory on the cluster's shared storage is used.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, out_dir or new_checkpoint_path(spark))
        if out_dir is None:
            log.info("Output folder: %s", self.root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> "Workspace":
        """Return a workspace rooted at a subdirectory."""
        return Workspace(self.spark, self.path(name))

    @property
    def export_path(self) -> str:
        """The path where the job publishes its export."""
        return self.path("export")

    @cached_property
    def database(self) -> Database:
        """The catalog database for this workspace's tables. The same root path always maps to the same database."""
        digest = hashlib.sha256(self.root.encode()).hexdigest()[:12]
        return Database(self.spark, f"gridreach_{digest}", self.path("tables"))

    def attach(self, table_paths: Mapping[str, str]) -> Database:
        """Register external Parquet tables in a separate database and return it. No data is copied."""
        database = self.child("attached").database
        for name, path in table_paths.items():
            database.register(name, files.qualify_path(self.spark, path))
        return database

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``df`` as a Parquet directory and return a DataFrame that reads it back."""
        with files.publishing(self.spark, self.path(name)) as staging_path:
            df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log run metrics and write them to ``reports/<name>.json``."""
        metrics_json = json.dumps(metrics, ensure_ascii=False)
        log.info("%s: %s", name, metrics_json)
        files.write_text(
            self.spark, self.path(f"reports/{name}.json"), metrics_json + "\n"
        )

    def report_rows(self, name: str, df: DataFrame) -> None:
        """Write a potentially large row-level report to ``reports/<name>`` as Parquet."""
        self.write(f"reports/{name}", df)
        log.info("%s: see %s", name, self.path(f"reports/{name}"))
