"""Tests for column expressions. Invalid values and malformed records are synthetic."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gridreach.functions import aggregates, csv_text, sphere, text, values, wkb
from gridreach.operators.csv_lines import validate_lines, faulty_lines
from gridreach.regions import LATITUDE_BAND, REGION_BOX, Box
from tests import made_up
from tests.support import assert_same_rows, create_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column ``v``, preserving input order."""

    def evaluate_expression(expression, data_type, inputs):
        rows = (
            create_dataframe(spark, f"place int, v {data_type}", enumerate(inputs))
            .select("place", expression)
            .collect()
        )
        return [result for _, result in sorted(rows, key=lambda row: row.place)]

    return evaluate_expression


def test_decimal_value_parses_only_plain_decimals(evaluate):
    invalid_inputs = ["", "nan", "+3.5", "1e1", "7d", " 12.5", "5.", ".5", "1\n", None]
    cases = {"-3.5": -3.5, "007": 7.0} | dict.fromkeys(invalid_inputs)
    assert evaluate(values.decimal_value(F.col("v")), "string", cases) == list(
        cases.values()
    )


def test_integer_value_parses_only_64_bit_integers(evaluate):
    cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
    }
    assert evaluate(values.integer_value(F.col("v")), "string", cases) == list(
        cases.values()
    )


def test_date_value_parses_only_valid_full_dates(evaluate):
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        ["2023-02-29", "2022-03", "2022-3-1", "2022-03-01 ", ""]
    )
    assert evaluate(values.date_value(F.col("v")), "string", cases) == list(
        cases.values()
    )


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        datetime(2022, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    assert evaluate(values.utc_date(F.col("v")), "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_decimal_text_uses_shortest_round_trip_form_without_exponent(evaluate):
    rng = Random(1)
    numbers = [round(rng.uniform(-9, 61), rng.randrange(12)) for _ in range(5000)]
    numbers += [0.0, -0.0, -2.0, 0.00001, -0.000123456, 1.5e-30, 12345678.9, 1e15]
    assert evaluate(text.decimal_text(F.col("v")), "double", numbers) == [
        f"{Decimal(repr(n)):f}" for n in numbers
    ]


def test_formats_points_as_geo_point_and_wkt(evaluate):
    assert evaluate(
        text.geo_point_text(F.lit(51.5), F.col("v")), "double", [-2.0, None]
    ) == ["{51.5, -2.0}", None]
    wkt = evaluate(text.point_wkt(F.col("v"), F.lit(51.05)), "double", [-3.0, 10.01])
    assert wkt == ["POINT (-3 51.05)", "POINT (10.01 51.05)"]


def test_postcode_key_removes_spaces_and_uppercases_only_ascii(evaluate):
    assert evaluate(
        text.postcode_key(F.col("v")), "string", [" zz1\N{NO-BREAK SPACE}1aé"]
    ) == ["ZZ11Aé"]


@pytest.mark.parametrize(
    "texts", [[], ["", "it's", "back\\slash", "${variable}", "\N{GRINNING FACE}"]]
)
def test_text_array_preserves_arbitrary_strings(evaluate, texts):
    assert evaluate(text.text_array(texts), "int", [0]) == [texts]


def test_split_fields(evaluate):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""","", c ,in"side': ["a,b", 'say "hi"', "", " c ", 'in"side'],
        '"two\nlines",' + "x" * 100_000: ["two\nlines", "x" * 100_000],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        'a,"open': None,
        'a,"open""': None,
    }
    assert evaluate(csv_text.split_fields(F.col("v")), "string", cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "fits_layout", [csv_text.fits_layout, csv_text.fits_layout_in_bulk]
)
def test_int_field_accepts_exactly_the_32_bit_range(evaluate, fits_layout):
    rng = Random(1)
    numbers = [
        sign * 2**31 + rng.randrange(-(10**k), 10**k)
        for sign in (1, -1) * 40
        for k in range(11)
    ]
    lines = [
        rng.choice(["{},x", '"{}",', "{:015},"]).format(number) for number in numbers
    ]
    valid_flags = evaluate(
        fits_layout(F.col("v"), {"n": "int", "t": "string"}), "string", lines
    )
    assert valid_flags == [-(2**31) <= number < 2**31 for number in numbers]


def test_text_after_closing_quote_is_bad_value_not_open_quote(spark):
    lines_df = create_dataframe(
        spark,
        made_up.LINES_SCHEMA,
        made_up.make_numbered_lines(
            "f", ["n,t", '1,"a,b"c', '1,"open""', '"1"x', '1,in"side']
        ),
    )
    schema = {"n": "int", "t": "string"}
    rejected_df = faulty_lines(validate_lines(lines_df, schema), schema).select(
        "line_no", "reason", "bad_column"
    )
    assert_same_rows(
        rejected_df,
        [(2, "bad_value", "t"), (3, "open_quote", None), (4, "field_count", None)],
    )


def test_point_wkb_encodes_doubles_exactly(evaluate):
    rng = Random(1)
    powers = [2.0**exponent for exponent in (-1074, -1022, -3, 0, 6, 1023)]
    numbers = [
        0.0,
        -0.0,
        *powers,
        *(
            math.nextafter(power, direction)
            for power in powers
            for direction in (0, math.inf)
        ),
    ]
    numbers += [rng.uniform(-180, 180) for _ in range(500)]
    encoded = evaluate(
        wkb.point_wkb("v", "51.5D"), "double", [*numbers, None, math.nan, math.inf]
    )
    assert (
        encoded == [made_up.point_wkb(number, 51.5) for number in numbers] + [None] * 3
    )


def test_read_point_handles_both_byte_orders_and_returns_null_for_invalid_wkb(evaluate):
    points = [made_up.point_wkb(1.5, -2.25, byte_order) for byte_order in "<>"]
    invalid_inputs = [
        None,
        b"",
        points[0][:-1],
        points[0] + bytes(16),
        made_up.point_wkb(math.nan, math.nan),
    ]
    assert (
        evaluate(wkb.read_point("v"), "binary", points + invalid_inputs)
        == [(1.5, -2.25)] * 2 + [None] * 5
    )


def test_polygon_readers_handle_both_byte_orders(evaluate):
    outer = made_up.make_rectangle(0, 0, 9, 9)
    inner = [(1, 1), (2, 1), (1, 2)]
    polygons = [
        made_up.polygon_wkb([outer], ">"),
        None,
        made_up.polygon_wkb([inner], "<"),
    ]
    closed_outer = [*outer, outer[0]]
    closed_inner = [*inner, inner[0]]
    assert evaluate(wkb.read_outline("v"), "binary", polygons) == [
        closed_outer,
        None,
        closed_inner,
    ]
    multipolygon = made_up.multipolygon_wkb(
        [made_up.polygon_wkb([outer, inner], ">"), polygons[2]]
    )
    assert evaluate(wkb.read_rings("v"), "binary", [multipolygon]) == [
        [closed_outer, closed_inner, closed_inner]
    ]


@pytest.mark.parametrize("reader", [wkb.read_outline, wkb.read_rings])
def test_polygon_readers_reject_points(evaluate, reader):
    with pytest.raises(PythonException, match="Not a 2D WKB polygon"):
        evaluate(reader("v"), "binary", [made_up.point_wkb(1, 2)])


def test_great_circle_distance_for_one_degree_of_latitude(evaluate):
    metres = evaluate(
        sphere.great_circle_metres("51D", "-2D", "v", "-2D"), "double", [51.0, 52.0]
    )
    assert metres == pytest.approx([0, 111_195.08])


def test_flag_percentage_and_distinct_list(spark):
    rows = [
        ("mixed", True, "y"),
        ("mixed", False, "X"),
        ("mixed", None, "y"),
        ("mixed", None, ""),
    ]
    rows += [("unknown", None, None)]
    grouped = create_dataframe(
        spark, "key string, flag boolean, name string", rows
    ).groupBy("key")
    summary_df = grouped.agg(
        aggregates.flag_percentage("flag"), aggregates.distinct_list("name")
    )
    assert_same_rows(summary_df, [("mixed", 50.0, "\nX\ny"), ("unknown", math.nan, "")])


def test_box_contains_handles_boundary_values(evaluate):
    latitudes = [51.27, 51.5, 51.9, 51.91, math.nan, None]
    assert evaluate(REGION_BOX.contains("v", F.lit(-2.5)), "double", latitudes) == [
        True,
        True,
        True,
        False,
        False,
        None,
    ]
    assert evaluate(
        REGION_BOX.contains("v", F.lit(-2.5), edges=False), "double", latitudes[:3]
    ) == [False, True, False]
    assert evaluate(LATITUDE_BAND.contains("v"), "double", [51.0, 52.1]) == [
        True,
        False,
    ]


@pytest.mark.parametrize("bounds", [(52, 51), (51, 52, -1, -3), (51, 52, -3)])
def test_box_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        Box(*bounds)
