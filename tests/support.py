"""Helpers for building small inputs and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridreach.definitions import get_sql_definition


def create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_dataset(
    data_dir: Path, name: str, schema: str, rows: Iterable[Sequence | Mapping]
) -> str:
    """Write a dataset to the data directory as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def report(out_dir: Path, name: str) -> dict:
    return json.loads((out_dir / "reports" / f"{name}.json").read_text())


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under the directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def great_circle_distance_metres(a: Sequence[float], b: Sequence[float]) -> float:
    """The great-circle distance between two (latitude, longitude) pairs."""
    (lat1, lon1), (lat2, lon2) = map(math.radians, a), map(math.radians, b)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371008.8 * math.asin(math.sqrt(haversine))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect a result as tuples sorted in a canonical order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. NaN equals NaN, and floats are compared with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its SQL definition run in DuckDB."""
    expected = (
        connect_duckdb(data_dir).sql(get_sql_definition(job_name)).to_arrow_table()
    )
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_same_rows(df, expected)


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    if isinstance(value, datetime):
        return (1, value.timestamp())
    return (1, round(value, 5)) if isinstance(value, int | float) else (2, str(value))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
