"""Per-step job timing. The final query plan is not enough, because the work happens in intermediate writes."""

import io
import time
from collections.abc import Callable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from gridreach.operators.profile import summarize
from gridreach.regions import REGION_BOX, Box
from gridreach.schemas import PROVENANCE_COLUMNS
from gridreach.sources.datasets import load
from gridreach.storage.catalog import Database
from gridreach.storage.workspace import Workspace

_STEPS = "step int, table_name string, seconds double, rows_read bigint, rows_written bigint, physical_plan string"


class TimedSteps:
    """Runs steps that each write one database table, and records their metrics."""

    def __init__(self, database: Database) -> None:
        self._database, self._steps = database, []

    def store(
        self,
        table_name: str,
        source: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Save ``transform(source)`` as a table. The timing includes the write and any jobs the transform triggers."""
        start_time = time.perf_counter()
        table = self._database.save(table_name, transformed := transform(source))
        elapsed_seconds = time.perf_counter() - start_time
        with redirect_stdout(io.StringIO()) as plan:
            transformed.explain("formatted")
        self._steps.append(
            (
                len(self._steps) + 1,
                table_name,
                elapsed_seconds,
                source.count(),
                table.count(),
                plan.getvalue(),
            )
        )
        return table

    def account(self) -> DataFrame:
        """Return one row of metrics per completed step."""
        return self._database.spark.createDataFrame(self._steps, _STEPS)


def timed_job_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = REGION_BOX,
) -> DataFrame:
    """Save and summarise readings in a bounding box, and return each step's duration, row counts and physical plan."""
    steps = TimedSteps(Workspace(spark, out_dir).database)
    readings = load(spark, data_dir, "signal_readings")
    regional_readings = steps.store(
        "regional_readings", readings, lambda df: df.filter(box.contains())
    )
    steps.store(
        "regional_summary", regional_readings.drop(*PROVENANCE_COLUMNS), summarize
    )
    return steps.account()
