"""Load the named datasets that jobs read from a data directory.

Each dataset is stored as ``<name>.parquet``. Datasets delivered as CSV or zip files may instead be a directory
``<name>`` of raw files or a single ``<name>.csv``, so every job can also run on raw input.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridreach.schemas import (
    RELEASE_2024,
    RELEASE_2025,
    SCANNER_FILE_SCHEMA,
    SUBSIDY_FILE_SCHEMA,
    Release,
)
from gridreach.session import apply_tuning_defaults
from gridreach.sources.archives import list_archives
from gridreach.sources.csv_files import read_csv, read_csv_by_name, read_lines
from gridreach.storage import files


def read_release(
    release: Release, spark: SparkSession, path: str, *, streaming: bool = False
) -> DataFrame:
    """Read a release's files by column name. Without ``row_no``, later files and records are treated as corrections.

    Streaming files can arrive in any order, so they must match the release's schema, including ``row_no``.
    """
    if streaming:
        return read_csv(spark, path, release.layout, multiline=True, streaming=True)
    required_columns = [name for name in release.layout if name != "row_no"]
    return read_csv_by_name(
        spark, path, release.layout, required=required_columns, order="row_no"
    )


_RAW_READERS: dict[str, Callable[..., DataFrame]] = {
    "signal_readings": partial(
        read_csv, layout={**SCANNER_FILE_SCHEMA, "rnum": "bigint"}
    ),
    "signal_lines": read_lines,
    "national_lines": read_lines,
    "signal_archives": list_archives,
    "coverage_lines": read_lines,
    "subsidy_premises": partial(read_csv_by_name, layout=SUBSIDY_FILE_SCHEMA),
    RELEASE_2024.dataset: partial(read_release, RELEASE_2024),
    RELEASE_2025.dataset: partial(read_release, RELEASE_2025),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset's Parquet table."""
    return f"{data_dir}/{name}.parquet"


def resolve_dataset_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a dataset's path. Raise if it exists in more than one form, since choosing one could omit rows."""
    raw_paths = (
        [f"{data_dir}/{name}", f"{data_dir}/{name}.csv"] if name in _RAW_READERS else []
    )
    existing_paths = [
        path
        for path in (table_path(data_dir, name), *raw_paths)
        if files.exists(spark, path)
    ]
    if not existing_paths:
        raise FileNotFoundError(f"The dataset {name} is not in {data_dir}.")
    if len(existing_paths) > 1:
        raise FileExistsError(
            f"The dataset {name} is both {' and '.join(existing_paths)}. Keep one of them in {data_dir}."
        )
    return existing_paths[0]


def load(
    spark: SparkSession, data_dir: str, name: str, **raw_options: bool
) -> DataFrame:
    """Read a dataset from its Parquet table, or from its raw files with the given options."""
    path = resolve_dataset_path(spark, data_dir, name)
    if path == table_path(data_dir, name):
        return apply_tuning_defaults(spark).read.parquet(path)
    return _RAW_READERS[name](apply_tuning_defaults(spark), path, **raw_options)
