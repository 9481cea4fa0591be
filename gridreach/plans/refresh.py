"""Rebuild all published datasets in a single resumable run."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridreach.operators.columns import require_columns
from gridreach.operators.csv_lines import LINE_KEY
from gridreach.plans.broadband.fixed_coverage import fixed_coverage_export
from gridreach.plans.broadband.gigabit import (
    postcode_gigabit_2024,
    postcode_gigabit_2025,
)
from gridreach.plans.broadband.subsidy import subsidy_postcode_export
from gridreach.plans.signal.grid_layer import grid_median_signal
from gridreach.schemas import (
    COORDINATES,
    RELEASE_2024,
    RELEASE_2025,
    SUBSIDY_FILE_SCHEMA,
    measure_columns,
)
from gridreach.sinks.csv_export import read_csv_export
from gridreach.sinks.geojson import read_geojson
from gridreach.sources.datasets import load
from gridreach.storage import files
from gridreach.storage.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """A published dataset's job, required input columns, location key column and export reader."""

    job: Callable[[SparkSession, str, str], DataFrame]
    inputs: Mapping[str, Iterable[str]]
    place: str
    read_export: Callable[[SparkSession, str], DataFrame] = read_csv_export

    @property
    def name(self) -> str:
        """The dataset name, also used as its output folder name."""
        return self.job.__name__


_POINTS_INPUTS = {"postcode_points": ("postcode", "admin_district_code", "lat", "lon")}
_DIRECTORY_INPUTS = {
    "postcode_directory": ("pcds", "lat", "lon", "oslaua"),
    "districts": ("ladcd", "ladnm", "cauthnm"),
}

PUBLICATIONS = (
    Publication(
        grid_median_signal,
        {
            "signal_readings": (*COORDINATES, *measure_columns("rssi", "sinr")),
            "grid_1km": ("plan_no", "shape"),
        },
        "plan_no",
        lambda spark, path: read_geojson(
            spark, path, StructType().add("plan_no", "string")
        ),
    ),
    Publication(
        postcode_gigabit_2024,
        {RELEASE_2024.dataset: RELEASE_2024.layout, **_POINTS_INPUTS},
        "postcode",
    ),
    Publication(
        postcode_gigabit_2025,
        {RELEASE_2025.dataset: RELEASE_2025.layout, **_POINTS_INPUTS},
        "postcode",
    ),
    Publication(
        subsidy_postcode_export,
        {"subsidy_premises": SUBSIDY_FILE_SCHEMA, **_DIRECTORY_INPUTS},
        "pcds",
    ),
    Publication(
        fixed_coverage_export,
        {"coverage_lines": (*LINE_KEY, "line_text"), **_DIRECTORY_INPUTS},
        "pcds",
    ),
)


def refresh_all_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, at_once: int = 3
) -> DataFrame:
    """Build all five published datasets under one root, and return statistics computed from the written exports.

    Exports run in batches of ``at_once``. Storage is checked before each batch, so a restart with the same root skips
    completed exports. Use a new root to publish new data.
    """
    for dataset in PUBLICATIONS:
        for input_name, columns in dataset.inputs.items():
            require_columns(
                load(spark, data_dir, input_name),
                columns,
                f"The input {input_name} of {dataset.name}",
            )
    root = Workspace(spark, out_dir)
    while pending := find_unpublished(root):
        publish(pending[:at_once], data_dir, root)
    return reduce(
        DataFrame.union,
        (_compute_export_stats(dataset, root) for dataset in PUBLICATIONS),
    )


def find_unpublished(root: Workspace) -> list[Publication]:
    """Return the datasets that have no export yet. Each job writes its export atomically as its final step."""
    return [
        dataset
        for dataset in PUBLICATIONS
        if not files.exists(root.spark, root.child(dataset.name).export_path)
    ]


def publish(datasets: Sequence[Publication], data_dir: str, root: Workspace) -> None:
    """Run the datasets' jobs concurrently, each writing to its own folder. A failed job does not stop the others."""

    @inheritable_thread_target(root.spark)
    def build(dataset: Publication) -> None:
        log.info("Building %s", dataset.name)
        dataset.job(root.spark, data_dir, root.path(dataset.name))

    with ThreadPoolExecutor(len(datasets)) as pool:
        futures = [pool.submit(build, dataset) for dataset in datasets]
    for future in futures:
        future.result()


def _compute_export_stats(dataset: Publication, root: Workspace) -> DataFrame:
    export = dataset.read_export(root.spark, root.child(dataset.name).export_path)
    return export.agg(
        F.lit(dataset.name).alias("dataset"),
        F.count("*").alias("row_count"),
        F.count_distinct(dataset.place).alias("distinct_places"),
    )
