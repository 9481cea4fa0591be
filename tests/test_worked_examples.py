"""Tests with hand-calculated results for each job's nulls, ties and thresholds. All test data is synthetic."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridreach.jobs import JOBS
from gridreach.schemas import (
    DISTRICT_CODE,
    DISTRICT_NAME,
    RELEASE_2024,
    RELEASE_2025,
    STATUS,
    WHITE_STATUS,
    to_ddl,
)
from tests import made_up
from tests.support import assert_same_rows, write_dataset

HOME = "E06000022"
NEXT_DOOR = "E06000023"
AWAY = "E07000001"
# Latitudes that fall in grid squares ST5972, ST5974 and ST5995 at the longitude shared by all test readings.
SOUTH, MIDDLE, NORTH = 51.4545, 51.4635, 51.6545


class ExampleDataFolder:
    """Helper that writes test datasets to a data folder and runs jobs against it."""

    def __init__(self, spark, folder) -> None:
        self._spark, self._folder = spark, folder

    def write(self, name, schema, rows) -> None:
        write_dataset(self._folder, name, schema, rows)

    def release(self, release, columns, rows) -> None:
        """Write release rows of ``uprn`` and ``columns``, numbered in input order. The district defaults to ``HOME``."""
        records = [
            {DISTRICT_CODE: HOME, **dict(zip(["uprn", *columns], row, strict=True))}
            for row in rows
        ]
        self.write(
            release.dataset,
            to_ddl(release.layout),
            [{**row, "row_no": n} for n, row in enumerate(records)][::-1],
        )

    def readings(self, columns, rows) -> None:
        records = [
            {
                "longitude": -2.5879,
                **dict(zip(["latitude", *columns], row, strict=True)),
            }
            for row in rows
        ]
        self.write("signal_readings", made_up.READINGS_SCHEMA, records)
        self.write(
            "grid_1km",
            made_up.GRID_SCHEMA,
            [
                made_up.make_square(359, northing_km)
                for northing_km in (172, 174, 180, 195)
            ],
        )

    def shapes(self, northings) -> None:
        rows = [
            {"postcode": postcode, "shape": made_up.point_wkb(359_500, northing)}
            for postcode, northing in northings.items()
        ]
        self.write("postcode_points", made_up.POINTS_SCHEMA, rows)

    def run(self, job_name, *args):
        return JOBS[job_name](self._spark, str(self._folder), *args)


@pytest.fixture
def example(spark, tmp_path) -> ExampleDataFolder:
    return ExampleDataFolder(spark, tmp_path)


def test_rollout_schedule(example):
    example.release(
        RELEASE_2025,
        [DISTRICT_CODE, "current_gigabit", RELEASE_2025.coverage_date],
        [
            (1, HOME, False, date(2030, 1, 1)),
            (1, HOME, False, date(2025, 3, 31)),
            (2, HOME, None, date(2025, 7, 1)),
            (3, HOME, True, date(2026, 1, 1)),
            (4, HOME, False, None),
            (5, AWAY, True, None),
            (6, None, False, date(2025, 1, 1)),
        ],
    )
    expected = [
        (date(2025, 1, 1), 1, 1, 50.0),
        (date(2025, 4, 1), 0, 1, 50.0),
        (date(2025, 7, 1), 1, 2, 75.0),
    ]
    assert_same_rows(
        example.run("rollout_schedule"), [(HOME, *row) for row in expected]
    )


def test_postcode_join_audit_and_gigabit_repaired(example, tmp_path):
    rows = [
        (1, "A 1", HOME, "x"),
        (1, "A 1", HOME, "x"),
        (2, "B 1", HOME, "x"),
        (3, "B 1", HOME, None),
    ]
    rows += [
        (4, "B 1", NEXT_DOOR, "y"),
        (5, None, HOME, "x"),
        (6, "", HOME, "x"),
        (7, "C 1", HOME, "x"),
    ]
    rows += [
        (8, "a\N{NO-BREAK SPACE}1 ", HOME, "x"),
        (9, "D 1", HOME, "x"),
        (10, "A 1", AWAY, "z"),
    ]
    example.release(RELEASE_2025, ["postcode", DISTRICT_CODE, DISTRICT_NAME], rows)
    districts = {"A 1": HOME, "A1": HOME, "B 1": NEXT_DOOR, "C 1": None}
    example.write(
        "postcode_points",
        "postcode string, admin_district_code string",
        districts.items(),
    )
    expected = [
        ("A 1", 2, 1, "ok", None),
        ("B 1", 3, 6, "multiplied", None),
        (None, 1, 0, "blank", None),
        ("", 1, 0, "blank", None),
        ("C 1", 1, 0, "other_district", None),
        ("a\N{NO-BREAK SPACE}1 ", 1, 0, "repairable", "A 1"),
        ("D 1", 1, 0, "unknown", None),
    ]
    assert_same_rows(example.run("postcode_join_audit"), expected)

    repaired_df = example.run("postcode_gigabit_repaired", str(tmp_path / "out"))
    assert_same_rows(
        repaired_df.select("postcode", "premises"), [("A 1", 2), ("B 1", 3), ("C 1", 1)]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "out/reports/unmatched_postcodes"),
        [(None, 1), ("", 1), ("D1", 1)],
    )


def test_postcode_gigabit_2025_treats_empty_strings_as_null_and_preserves_whitespace(
    example,
):
    suppliers = ["b", "", " ", "B", "b", None]
    rows = [
        (uprn, "A", supplier, None if uprn else "", uprn < 2 or None)
        for uprn, supplier in enumerate(suppliers)
    ]
    example.release(
        RELEASE_2025, ["postcode", "bduk_gis_supplier", DISTRICT_NAME, "bduk_gis"], rows
    )
    example.write(
        "postcode_points", made_up.POINTS_SCHEMA, [("A", HOME, 51.5, -2.0, None)]
    )
    columns = [
        "gis_suppliers",
        "hubs_suppliers",
        DISTRICT_NAME,
        "bduk_gis_prop",
        "bduk_hubs_prop",
        "geo_point_2d",
    ]
    expected = (" \nB\nb", "", None, 100.0, math.nan, "{51.5, -2.0}")
    assert_same_rows(example.run("postcode_gigabit_2025").select(columns), [expected])


def test_status_transitions(example):
    columns = [DISTRICT_CODE, STATUS, "current_gigabit"]
    before = [
        (1, AWAY, WHITE_STATUS, False),
        (2, HOME, WHITE_STATUS, None),
        (3, HOME, "old", True),
        (3, HOME, WHITE_STATUS, False),
    ]
    before += [
        (4, HOME, WHITE_STATUS, True),
        (5, HOME, None, False),
        (6, HOME, "gone", None),
    ]
    example.release(RELEASE_2024, columns, before)
    after = [
        (1, HOME, "served", True),
        (2, HOME, "served", True),
        (3, HOME, "served", None),
        (4, HOME, WHITE_STATUS, True),
    ]
    example.release(
        RELEASE_2025, columns, [*after, (5, None, None, True), (7, HOME, "new", True)]
    )
    expected = [
        (HOME, WHITE_STATUS, "served", 3, 75.0, 1),
        (HOME, WHITE_STATUS, WHITE_STATUS, 1, 25.0, 0),
        (None, None, None, 1, 100.0, 1),
    ]
    assert_same_rows(example.run("status_transitions"), expected)


def test_district_gigabit_rollup(example):
    rows = [
        (1, HOME, "A", WHITE_STATUS, True),
        (2, NEXT_DOOR, "A", None, False),
        (3, NEXT_DOOR, "a", "gigabit white", False),
    ]
    rows += [
        (4, NEXT_DOOR, None, WHITE_STATUS, False),
        (5, AWAY, "B", WHITE_STATUS, True),
        (5, None, "B", None, None),
    ]
    example.release(
        RELEASE_2025, [DISTRICT_CODE, "postcode", STATUS, "current_gigabit"], rows
    )
    example.write(
        "districts",
        "ladcd string, ladnm string, cauthnm string",
        [(HOME, "h", "W"), (NEXT_DOOR, "n", "W")],
    )
    expected = [
        ("district", "W", HOME, 1, 1, 1, 100.0),
        ("district", "W", NEXT_DOOR, 3, 2, 1, 0.0),
        ("district", None, None, 1, 1, 0, math.nan),
        ("authority", "W", None, 4, 2, 2, 25.0),
        ("authority", None, None, 1, 1, 0, math.nan),
        ("all", None, None, 5, 3, 2, 25.0),
    ]
    assert_same_rows(
        example.run("district_gigabit_rollup"), [(*row, math.nan) for row in expected]
    )


def test_supplier_programme_footprint(example):
    example.release(
        RELEASE_2025,
        [
            "bduk_gis_supplier",
            "bduk_gis_contract_name",
            "bduk_hubs_supplier",
            "postcode",
            "current_gigabit",
        ],
        [
            (1, " ÉCLAIR ", "Lot", "Wire", "A", True),
            (2, "éclair", "lot", None, "A", None),
            (3, "éclair", None, None, None, False),
            (4, "replaced", None, None, "B", True),
            (4, "eclair", None, "  ", "B", True),
            (5, "", "Lot", None, "C", True),
        ],
    )
    expected = [
        ("gis", "éclair", 3, 1, 1, 2, 75.0),
        ("gis", "eclair", 1, 1, 1, 0, 25.0),
    ]
    expected += [("hubs", "wire", 1, 1, 1, 0, 100.0)]
    assert_same_rows(example.run("supplier_programme_footprint"), expected)


def test_coverage_source_comparison(example):
    rows = [
        (1, "A", False),
        (1, "A", True),
        (2, "A", False),
        (3, "A", False),
        (4, "A", None),
        (5, "B", None),
    ]
    rows += [(6, "C", True), (7, "", True), (8, "a", True)]
    example.release(RELEASE_2024, ["postcode", "current_gigabit"], rows)
    first_file_lines = made_up.make_numbered_lines(
        "x.csv",
        ["postcode_space,gigabit_pct", "A,10", "B,5", "C,1e1", ",7", "A,99,faulty"],
    )
    second_file_lines = made_up.make_numbered_lines(
        "y.csv", ["gigabit_pct,postcode_space", "40.5,A"]
    )
    example.write(
        "coverage_lines", made_up.LINES_SCHEMA, first_file_lines + second_file_lines
    )
    assert_same_rows(
        example.run("coverage_source_comparison"), [("A", 3, 100 / 3, 40.5, -7.166667)]
    )


def test_premises_release_upsert(example):
    early_date = date(2025, 1, 1)
    late_date = date(2026, 1, 1)
    before = [
        (1, "kept", early_date, "s"),
        (2, "wrong", None, None),
        (2, "gone", early_date, "s"),
    ]
    example.release(
        RELEASE_2024, ["postcode", RELEASE_2024.coverage_date, "supplier"], before
    )
    after = [(1, None, None, "t"), (3, "new", late_date, None)]
    example.release(
        RELEASE_2025,
        ["postcode", RELEASE_2025.coverage_date, "bduk_gis_supplier"],
        after,
    )
    expected = [
        (1, None, HOME, None, None, None, None, "t", "2024-09", "2025-01", True),
        (
            2,
            "gone",
            HOME,
            None,
            None,
            early_date,
            "s",
            None,
            "2024-09",
            "2024-09",
            False,
        ),
        (3, "new", HOME, None, None, late_date, None, None, "2025-01", "2025-01", True),
    ]
    assert_same_rows(example.run("premises_release_upsert"), expected)


def test_best_operator_per_square(example):
    rows = [(SOUTH, "-100", -90.0, "-90", "-105"), (SOUTH, "-80", None, "n.a.", None)]
    rows += [
        (MIDDLE, "-105.001", math.nan, "-104", " -1"),
        (NORTH, "-", None, None, None),
    ]
    rows += [(0.0, "-1", -1.0, "-1", "-1")]
    example.readings(
        [f"rsrp_top1_{operator}" for operator in ("3uk", "ee", "o2", "vf")], rows
    )
    expected = [
        ("ST5972", "3uk", -90.0, 4, 4, "full"),
        ("ST5974", "o2", -104.0, 2, 1, "partial"),
        ("ST5995", None, None, 0, 0, "none"),
    ]
    assert_same_rows(example.run("best_operator_per_square"), expected)


def test_square_yearly_change(example):
    rows = [
        (SOUTH, "2020-12-01", "-100"),
        (SOUTH, "2020-01-01", "-95"),
        (SOUTH, "2021-06-01", "junk"),
    ]
    rows += [
        (SOUTH, "2022-02-30", "-1"),
        *[(SOUTH, "2023-01-01", "-90.25")] * 2,
        (MIDDLE, "2023-01-01", "-80"),
    ]
    example.readings(["month_year", "rsrp_top1_vf"], rows)
    expected = [
        ("ST5972", "vf", 2020, 2, -97.5, None, None),
        ("ST5972", "vf", 2023, 2, -90.25, 2020, 7.25),
        ("ST5974", "vf", 2023, 1, -80.0, None, None),
    ]
    assert_same_rows(example.run("square_yearly_change"), expected)


def test_postcode_signal_and_gigabit(example):
    example.readings(["rsrp_top1_ee"], [(SOUTH, -105.5), (MIDDLE, -105.0)])
    example.shapes(
        {
            "poor": 172_500,
            "half": 172_500,
            "unknown": 172_500,
            "good": 174_500,
            "edge": 174_000,
            "none": 1,
        }
    )
    rows = [
        (1, "poor", False),
        (2, "half", True),
        (3, "half", False),
        (4, "unknown", None),
        (5, "good", False),
    ]
    example.release(
        RELEASE_2025,
        ["postcode", "current_gigabit"],
        [*rows, (6, "edge", True), (7, "Poor", True)],
    )
    expected = [
        ("poor", 1, 0.0, "ST5972", -105.5, 0, True),
        ("half", 2, 50.0, "ST5972", -105.5, 0, False),
        ("unknown", 1, None, "ST5972", -105.5, 0, None),
        ("good", 1, 0.0, "ST5974", -105.0, 1, False),
        ("edge", 1, 100.0, None, None, None, None),
    ]
    assert_same_rows(example.run("postcode_signal_and_gigabit"), expected)


def test_survey_blind_spots(example):
    rows = [(SOUTH, "a", 1, "2023-01-01")] * 2 + [
        (SOUTH, "b", 1, "2020-01-01"),
        (MIDDLE, "a", 2, "2021-01-01"),
    ]
    example.readings(
        ["source_file", "rnum", "month_year"], [*rows, (NORTH, "a", 3, "2022-02-30")]
    )
    example.shapes(
        {"S": 172_500, "M": 174_500, "U": 180_500, "N": 195_500, "edge": 195_000}
    )
    example.release(
        RELEASE_2025,
        ["postcode"],
        [(0, "U"), *enumerate(["S", "M", "U", "N", "N", "edge"])],
    )
    expected = [
        ("ST5995", 2, 1, None, 1, 40.0),
        ("ST5980", 1, 0, None, 2, 60.0),
        ("ST5974", 1, 1, date(2021, 1, 1), 3, 80.0),
        ("ST5972", 1, 2, date(2023, 1, 1), 4, 100.0),
    ]
    assert_same_rows(example.run("survey_blind_spots"), expected)


def test_rows_in_millions_rounds_half_up(example, tmp_path):
    source_files = pa.concat_arrays(
        [pa.repeat("a", 2_500_000), pa.repeat("b", 499_999)]
    )
    pq.write_table(
        pa.table({"source_file": source_files}), tmp_path / "signal_readings.parquet"
    )
    expected = [("a", 2_500_000, 3.0), ("b", 499_999, 0.0), (None, 2_999_999, 3.0)]
    assert_same_rows(example.run("rows_in_millions"), expected)


def test_timed_job_plan_reports_row_counts_per_write(example):
    example.readings([], [(SOUTH,), (NORTH,), (0.0,)])
    store_step, summary_step = example.run("timed_job_plan").orderBy("step").collect()
    assert [
        (step.rows_read, step.rows_written) for step in (store_step, summary_step)
    ] == [(3, 2), (2, 49)]
    assert store_step.seconds > 0 and "PushedFilters" in store_step.physical_plan
