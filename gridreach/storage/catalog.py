"""Named Parquet tables in a Spark catalogue database."""

from collections.abc import Mapping
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridreach.functions.text import text_array
from gridreach.operators.columns import quoted
from gridreach.storage.batches import BatchFolder

IfExists = Literal["replace", "keep", "fail"]

_DESCRIPTION_SCHEMA = "table_name string, column_name string, position int, column_type string, table_rows bigint"


class TableExistsError(Exception):
    """Raised when creating a table that already exists."""


class Database:
    """A catalogue database whose tables are stored under one folder.

    Saving a table writes a new version alongside the old one and then updates the catalogue entry. A failed write
    leaves the previous version readable, and a table can be overwritten by a query that reads from it. The folder is
    the source of truth, so a session without a persistent metastore can still find tables from earlier runs.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = name
        self._folder = folder
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION :folder",
            {"folder": folder},
        )

    def table(self, table_name: str) -> DataFrame:
        """Read a table, registering its latest stored version if it is missing from the catalogue."""
        if not self.spark.catalog.tableExists(self._full_name(table_name)):
            versions = self._versions(table_name)
            if committed_versions := versions.batches():
                return self.register(
                    table_name, versions.path_of(committed_versions[-1])
                )
        return self.spark.table(self._full_name(table_name))

    def register(
        self, table_name: str, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Register existing Parquet data as an external table, replacing any table with the same name."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._full_name(table_name)}")
        return self.spark.catalog.createTable(
            self._full_name(table_name), path, "parquet", schema
        )

    def save(
        self, table_name: str, df: DataFrame, if_exists: IfExists = "replace"
    ) -> DataFrame:
        """Save ``df`` as a table and return the stored table."""
        versions = self._versions(table_name)
        next_version = versions.next_batch()
        if if_exists != "replace" and (
            next_version > 0
            or self.spark.catalog.tableExists(self._full_name(table_name))
        ):
            if if_exists == "fail":
                raise TableExistsError(
                    f"Table {table_name} already exists in {self._folder}."
                )
            return self.table(table_name)
        versions.append(next_version, df)
        return self.register(table_name, versions.path_of(next_version), df.schema)

    def add_columns(self, table_name: str, columns: Mapping[str, Column]) -> DataFrame:
        """Add computed columns to a stored table, preserving all existing rows and columns."""
        df = self.table(table_name)
        if conflicting_columns := sorted(
            {column.lower() for column in columns}
            & {column.lower() for column in df.columns}
        ):
            raise ValueError(
                f"Table {table_name} already has the columns {conflicting_columns}."
            )
        return self.save(table_name, df.withColumns(dict(columns)))

    def table_names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of registered tables that match a ``SHOW TABLES`` pattern such as ``*code*``."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {quoted(self.name)} LIKE :pattern", {"pattern": pattern}
        )
        return sorted(
            table.tableName for table in tables.collect() if not table.isTemporary
        )

    def describe(self, pattern: str = "*") -> DataFrame:
        """Return one row per column of the matching tables, with its position, its type and the table's row count."""
        descriptions = [
            self._describe_table(table_name) for table_name in self.table_names(pattern)
        ]
        return (
            reduce(DataFrame.union, descriptions)
            if descriptions
            else self.spark.createDataFrame([], _DESCRIPTION_SCHEMA)
        )

    def _describe_table(self, table_name: str) -> DataFrame:
        df = self.table(table_name)
        column_names, column_types = map(text_array, zip(*df.dtypes, strict=True))
        return (
            df.agg(F.count("*").alias("table_rows"))
            .select(
                "table_rows", F.posexplode(column_names).alias("place", "column_name")
            )
            .select(
                F.lit(table_name).alias("table_name"),
                "column_name",
                (F.col("place") + 1).alias("position"),
                F.get(column_types, "place").alias("column_type"),
                "table_rows",
            )
        )

    def _full_name(self, table_name: str) -> str:
        return f"{quoted(self.name)}.{quoted(table_name)}"

    def _versions(self, table_name: str) -> BatchFolder:
        return BatchFolder(self.spark, f"{self._folder}/{table_name}")
