"""Read external database tables over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    """A database table and its JDBC connection settings.

    ``options`` accepts any Spark JDBC option, such as credentials, ``fetchsize``, or ``partitionColumn`` and its bounds
    for a parallel read. A table without a numeric column can be partitioned by ``predicates`` instead, one per task.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    predicates: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Spark pushes projections and simple filters down to the database."""
        predicates = list(self.predicates) or None
        return spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=dict(self.options)
        )
