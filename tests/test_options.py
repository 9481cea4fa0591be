"""Tests for jobs run with non-default regions and thresholds."""

import pytest

from gridreach.definitions import get_sql_definition
from gridreach.jobs import JOBS
from gridreach.regions import Box
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows

# Each case is (job name, options, default text in the SQL definition, equivalent replacement text).
CASES = [
    ("grid_median_signal", {"tile": "SO"}, "'ST'", "'SO'"),
    (
        "monthly_operator_trend",
        {"box": Box(51.69, 51.9, -3.021, -2.252)},
        "51.27",
        "51.69",
    ),
    (
        "grid_zoom_levels",
        {"sizes": (500, 1500)},
        "100, 1000, 10000, 100000",
        "500, 1500",
    ),
    ("weak_signal_patches", {"weak_below": -100.0}, "level < -105", "level < -100"),
    ("fill_undriven_squares", {"reach": 1}, "fill_round < 5", "fill_round < 1"),
    (
        "nearest_postcode_signal",
        {"max_metres": 400.0},
        "metres <= 1000",
        "metres <= 400",
    ),
    ("drive_summaries", {"max_step_metres": 300.0}, "metres <= 1000", "metres <= 300"),
    ("white_postcode_clusters", {"max_metres": 600.0}, "1000 ** 2", "600 ** 2"),
    (
        "postcode_gigabit_2024",
        {"districts": ("E07000001",)},
        "E0600002[2-5]",
        "E07000001",
    ),
    ("fixed_coverage_export", {"areas": ("QQ",)}, "BA|BS|GL|SN", "QQ"),
    (
        "subsidy_postcode_export",
        {"authority": "west of england"},
        "West of England",
        "west of england",
    ),
]


@pytest.mark.parametrize(
    ("name", "options", "default", "changed"), CASES, ids=[case[0] for case in CASES]
)
def test_option_override_matches_modified_sql_definition(
    spark, awkward_dir, name, options, default, changed
):
    definition = get_sql_definition(name)
    conn = connect_duckdb(awkward_dir)
    expected = conn.sql(definition.replace(default, changed)).to_arrow_table()
    assert (
        []
        != collect_sorted_rows(expected)
        != collect_sorted_rows(conn.sql(definition).to_arrow_table())
    )
    assert_same_rows(JOBS[name](spark, awkward_dir, **options), expected)


def test_non_nested_zoom_levels_are_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="multiple"):
        JOBS["grid_zoom_levels"](spark, awkward_dir, sizes=(200, 500))
