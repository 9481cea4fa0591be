"""Test that approximate and sampling jobs stay within tolerance of the exact results."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridreach.definitions import get_sql_definition
from gridreach.jobs import JOBS
from gridreach.plans.signal.trends import rollup_area_by_period
from gridreach.schemas import SCANNER_FILE_SCHEMA, measure_columns
from gridreach.sources.datasets import load
from gridreach.spatial.national_grid import to_national_grid
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def source_columns(data_dir) -> dict[str, list]:
    return pq.read_table(
        f"{data_dir}/signal_readings.parquet", columns=list(SCANNER_FILE_SCHEMA)
    ).to_pydict()


@pytest.fixture(scope="module")
def placed_readings(data_dir) -> list[dict]:
    return (
        connect_duckdb(data_dir)
        .sql(get_sql_definition("placed_readings"))
        .to_arrow_table()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def by_square(placed_readings) -> dict[str, list[dict]]:
    readings_by_square = defaultdict(list)
    for reading in placed_readings:
        readings_by_square[reading["plan_no"]].append(reading)
    return {
        plan_no: readings for plan_no, readings in readings_by_square.items() if plan_no
    }


def count_distinct(values: list) -> int:
    return len({value if value == value else "NaN" for value in values} - {None})


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_near_rank(
    estimate: float | None, values: list[float], quantile: float
) -> None:
    """Assert that the estimate is within 1% rank error of the given quantile."""
    if not values:
        assert estimate is None
        return
    min_rank = math.floor((quantile - 0.01) * len(values))
    max_rank = math.ceil((quantile + 0.01) * len(values)) + 1
    sorted_values = sorted(values)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(values)) - 1]
    )


def test_raw_table_profile(spark, data_dir, source_columns):
    profile = {
        row.column_name: row
        for row in JOBS["raw_table_profile"](spark, data_dir).collect()
    }
    assert {name: row.column_type for name, row in profile.items()} == {
        **SCANNER_FILE_SCHEMA,
        "rnum": "bigint",
    }
    for name, values in source_columns.items():
        row, non_null_values = profile[name], [
            value for value in values if value is not None
        ]
        assert (row.row_count, row.approx_unique) == (
            len(values),
            approx_count(count_distinct(values)),
        )
        null_percentage = Decimal(100 * values.count(None)) / len(values)
        assert row.null_percentage == null_percentage.quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        strings = non_null_values if row.column_type == "string" else []
        assert (row.min_text, row.max_text) == (
            min(strings, default=None),
            max(strings, default=None),
        )
        numbers = (
            []
            if row.column_type == "string"
            else list(filter(math.isfinite, non_null_values))
        )
        expected_stats = (
            [min(numbers), max(numbers), np.mean(numbers), np.std(numbers, ddof=1)]
            if numbers
            else [None] * 4
        )
        assert [row.min_number, row.max_number, row.mean, row.std] == pytest.approx(
            expected_stats
        )
        for estimate, quantile in [(row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)]:
            assert_near_rank(estimate, numbers, quantile)


def test_distinct_values_per_column(spark, data_dir, source_columns):
    actual = {
        name: tuple(stats)
        for name, *stats in JOBS["approx_distinct_per_column"](
            spark, data_dir
        ).collect()
    }
    assert actual == {
        name: (approx_count(count_distinct(values)), None in values)
        for name, values in source_columns.items()
    }


def test_grid_medians(spark, data_dir, by_square):
    estimates = JOBS["approx_grid_medians"](spark, data_dir).collect()
    assert {row.plan_no: row.readings for row in estimates} == {
        name: len(rows) for name, rows in by_square.items()
    }
    for row in estimates:
        for name in measure_columns("rssi", "sinr"):
            assert_near_rank(
                row[name],
                [
                    reading[name]
                    for reading in by_square[row.plan_no]
                    if reading[name] is not None
                ],
                0.5,
            )


def test_area_surveyed_rolls_up_from_stored_sketches(
    spark, data_dir, placed_readings, tmp_path
):
    cells_by_period = defaultdict(list)
    for reading in placed_readings:
        if reading["month"] and reading["easting"] is not None:
            for period in (
                f"{reading['month']:%Y-%m}",
                f"{reading['month']:%Y}",
                "all",
            ):
                cells_by_period[period].append(
                    (reading["easting"] // 100, reading["northing"] // 100)
                )
    areas_df = JOBS["approx_area_surveyed"](spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(areas_df) == [
        (period, len(cells), approx_count(len(set(cells))))
        for period, cells in sorted(cells_by_period.items())
    ]

    sketches_df = spark.read.parquet(str(tmp_path / "monthly_area_sketches"))
    assert sketches_df.selectExpr("max(length(cells))").first()[0] < 20_000
    assert collect_sorted_rows(
        rollup_area_by_period(sketches_df.union(sketches_df))
    ) == [
        (period, 2 * reading_count, approx_count(cell_count))
        for period, reading_count, cell_count in collect_sorted_rows(areas_df)
    ]


def test_region_sample_is_deterministic_and_proportional(
    spark, data_dir, placed_readings
):
    sample_df = JOBS["sample_one_percent"](spark, data_dir)
    assert sample_df.exceptAll(
        load(spark, data_dir, "signal_readings").drop("delivered_at")
    ).isEmpty()
    assert_same_rows(sample_df, JOBS["sample_one_percent"](spark, data_dir))
    sampled_rows = sample_df.collect()
    for column in ("source_file", "pci_top1_3uk", None):
        sample_counts = Counter(column and row[column] for row in sampled_rows)
        for group, row_count in Counter(
            column and row[column] for row in placed_readings if row["in_region"]
        ).items():
            assert (
                abs(sample_counts[group] - row_count / 100)
                <= 5 * math.sqrt(row_count / 100) + 5
            )


def test_stratified_sample_per_square(spark, data_dir, by_square):
    sample, same_seed_sample, other_seed_sample = (
        collect_sorted_rows(JOBS["sample_per_square"](spark, data_dir, seed=seed))
        for seed in (1, 1, 2)
    )
    assert sample == same_seed_sample != other_seed_sample
    assert {row[0] for row in sample} == set(by_square)
    for plan_no, readings in by_square.items():
        distinct = {
            (row["source_file"], row["rnum"], row["latitude"], row["longitude"])
            for row in readings
        }
        sample_size, sampled_rows = min(25, len(distinct)), [
            row[1:] for row in sample if row[0] == plan_no
        ]
        assert [row[:3] for row in sampled_rows] == [
            (i + 1, len(distinct), len(distinct) / sample_size)
            for i in range(sample_size)
        ]
        assert len({row[3:] for row in sampled_rows} & distinct) == sample_size


def test_deduplicates_to_one_source_row_per_cell_id(spark, data_dir, source_columns):
    deduplicated_df = JOBS["one_reading_per_cell"](spark, data_dir)
    assert_same_rows(
        deduplicated_df.select("pci_top1_3uk"), zip(set(source_columns["pci_top1_3uk"]))
    )
    assert deduplicated_df.exceptAll(
        load(spark, data_dir, "signal_readings").drop("delivered_at")
    ).isEmpty()


def test_derived_postcode_coordinates_round_trip_to_national_grid(spark, data_dir):
    derived_df = JOBS["postcode_shape_to_wgs84"](spark, data_dir)
    expected_positions = (
        connect_duckdb(data_dir)
        .sql(get_sql_definition("postcode_positions"))
        .fetchall()
    )
    assert_same_rows(
        derived_df.select("postcode", "easting", "northing"), expected_positions
    )

    projected_df = to_national_grid(
        derived_df.withColumnsRenamed({"easting": "x", "northing": "y"})
    )
    for row in projected_df.join(
        load(spark, data_dir, "postcode_points"), "postcode"
    ).collect():
        assert [row.easting, row.northing] == pytest.approx([row.x, row.y], abs=0.01)
        if None in (row.x, row.lat, row.lon):
            assert row.disagrees is None
        else:
            assert row.disagrees == (
                max(abs(row.lat - row.latitude), abs(row.lon - row.longitude)) > 1e-4
            )
