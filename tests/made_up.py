"""Synthetic test data. All names, postcodes, readings and corrupt files here are fictitious."""

import csv
import io
import math
import struct
import warnings
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from gridreach.regions import REGION_AUTHORITY, REGION_DISTRICTS
from gridreach.schemas import (
    COVERAGE_FILE_SCHEMA,
    DISTRICT_CODE,
    DISTRICT_NAME,
    FLAGS,
    OPERATORS,
    READINGS_TABLE_SCHEMA,
    RELEASE_2024,
    RELEASE_2025,
    SCANNER_FILE_SCHEMA,
    STATUS,
    STATUS_COLUMNS,
    SUBSIDY_FILE_SCHEMA,
    Release,
    to_ddl,
    measure_column,
)
from tests.support import write_dataset

READINGS_SCHEMA = to_ddl(READINGS_TABLE_SCHEMA)
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
ARCHIVES_SCHEMA = "archive_id bigint, archive_name string, content binary"
POINTS_SCHEMA = (
    "postcode string, admin_district_code string, lat double, lon double, shape binary"
)
GRID_SCHEMA = "plan_no string, shape string"

Ring = Sequence[tuple[float, float]]

_DIRTY_MEASURE_VALUES = [
    "n.a.",
    "-",
    "N/A",
    "nan",
    "NaN",
    " 12.5",
    "1E1",
    "1e1",
    "+3.5",
    "12,5",
    "7d",
    "4.5/6.0",
    "\N{MINUS SIGN}3",
]
_DIRTY_MEASURE_VALUES += [
    "",
    ".5",
    "5.",
    "7 ",
    "\N{ARABIC-INDIC DIGIT THREE}",
    'a "b"',
    "back\\slash",
    "infinity",
    None,
]
_MONTHS = ["2021-12-01", "2022-01-01", "2022-01-17", "2022-03-01", "2024-02-29"] * 4
_MONTHS += [
    "2022-02-30",
    "2022-03",
    "2022-3-1",
    "01/03/2022",
    " 2022-03-01",
    "2022-03-01T00",
    "",
    None,
]
_INVALID_POSITIONS = [
    (None, None),
    (51.7, None),
    (math.nan, -2.6),
    (51.7, math.inf),
    (0.0, 0.0),
    (-2.6, 51.7),
]
_INVALID_POSITIONS += [
    (99.999999, 0.0),
    (51.27, -3.021),
    (51.9, -2.252),
    (51.0, -3.0),
    (52.0, -1.0),
    (49.0, -9.0),
]
_INVALID_POSITIONS += [
    (61.0, 2.0),
    (51.6875, -2.625),
    (51.6875, -2.59375),
    (51.7, -2.5625),
    (51.71875, -2.5625),
]
# Timestamps on both sides of a year boundary and a week boundary, in UTC.
_DELIVERY_TIMESTAMPS = [
    datetime(2023, 1, day, tzinfo=UTC) - timedelta(microseconds=offset)
    for day in (1, 2)
    for offset in (0, 1)
]
_DELIVERY_TIMESTAMPS += [datetime(2022, 4, day, 23, tzinfo=UTC) for day in (1, 2)]
_POSTCODES = [f"ZZ{number} 1AA" for number in range(40)] + ["Z1 1AA"]
_MISTYPED_POSTCODES = [
    None,
    "",
    "zz1 1aa",
    "ZZ21AA",
    "ZZ3 1AA ",
    "ZZ4\N{NO-BREAK SPACE}1AA",
    "ZZ999 9ZZ",
    " ",
]
_DISTRICT_CODES = [*REGION_DISTRICTS, "E07000001", "E07000002", "e06000022", None]
_STATUSES = [*STATUS_COLUMNS] * 4 + [
    "gigabit white",
    "Gigabit White ",
    "a.b `c`",
    "postcode",
    "",
    None,
]
_NAMES = [
    "Wire & Co",
    " wire & co ",
    "WIRE & CO",
    'The "Fibre", Ltd',
    "Éclair",
    "éclair",
    "two\nlines",
    "cr\r\nlf",
]
_NAMES += [
    "lone\rreturn",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    "ends\\",
    "\ttab",
    "#",
    "",
    " ",
    *[None] * 3,
]


def point_wkb(x: float, y: float, byte_order: str = "<") -> bytes:
    return struct.pack(f"{byte_order}BI2d", byte_order == "<", 1, x, y)


def polygon_wkb(rings: Sequence[Ring], byte_order: str = "<") -> bytes:
    closed_rings = [
        [coord for vertex in [*ring, ring[0]] for coord in vertex] for ring in rings
    ]
    packed_rings = (
        struct.pack(f"{byte_order}I{len(coords)}d", len(coords) // 2, *coords)
        for coords in closed_rings
    )
    return struct.pack(f"{byte_order}B2I", byte_order == "<", 3, len(rings)) + b"".join(
        packed_rings
    )


def multipolygon_wkb(polygons: Sequence[bytes]) -> bytes:
    return struct.pack("<B2I", 1, 6, len(polygons)) + b"".join(polygons)


def make_rectangle(west: float, south: float, east: float, north: float) -> Ring:
    return [(west, south), (east, south), (east, north), (west, north)]


def make_square(x: int, y: int) -> tuple[str, str]:
    """Return the grid reference and hex WKB of the square at (x, y) km, varying byte order, winding and hex case."""
    tile = {(3, 1): "ST", (4, 1): "SU", (3, 2): "SO", (4, 2): "SP"}[x // 100, y // 100]
    ring = make_rectangle(x * 1000, y * 1000, x * 1000 + 1000, y * 1000 + 1000)[
        :: 1 if y % 2 else -1
    ]
    wkb_hex = polygon_wkb([ring], "<>"[x % 2]).hex()
    return f"{tile}{x % 100:02}{y % 100:02}", (
        wkb_hex.upper() if (x + y) % 3 else wkb_hex
    )


def make_csv_line(fields: Iterable[object], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_scanner_line(**fields: object) -> str:
    """Build a scanner CSV line. Coordinates default to a point in the region; other fields default to empty."""
    return make_csv_line(
        {"latitude": 51.5, "longitude": -2.5, **fields}.get(name)
        for name in SCANNER_FILE_SCHEMA
    )


def make_numbered_lines(
    file_name: str, lines: Iterable[str]
) -> list[tuple[str, int, str]]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def make_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def build_edge_case_archives() -> list[bytes]:
    """Build zip archives covering each kind of schema drift and corruption."""
    valid_csv = "latitude,longitude,month_year,rssi_top1_ee,sinr_top1_ee,rnum\n51.5,-2.5,2022-01-01,-70,-3.50,1\n"
    boundary_csv = 'longitude,latitude,note\n-3.021,51.27,"a\n\nb"\n\n-2.252,51.9,""\n-2.251,51.5,x\n-2.5\n-2.5,5.15e1,y'
    drifted_csv = "\N{BYTE ORDER MARK}latitude,longitude,sinr_top1_ee,rssi_top1_ee,RNUM,member,\r\n"
    drifted_csv += '51.6,-2.6,7,-71.5,9223372036854775808,m,1\r\n0,0,n.a.,,,,\r\n"51.6","-2.6","","",007,"q""",2\r\n'
    legend_csv = 'Latitude,longitude\n"two\nlines",1\n'
    uncompressed_zip = make_zip(
        ("a.csv", valid_csv), ("z.txt", "sound"), method=zipfile.ZIP_STORED
    )
    return [
        make_zip(
            ("a.csv", valid_csv),
            ("north/", ""),
            ("north/a.CSV", boundary_csv),
            ("readme.txt", "hello"),
        ),
        make_zip(
            ("relevé.csv", drifted_csv),
            ("header_only.csv", "latitude,longitude,unused\n"),
            ("nothing.csv", ""),
        ),
        make_zip(
            ("twice.csv", valid_csv),
            (
                "twice.csv",
                valid_csv + "51.4,-2.4,2022-02-30,,,2\n51.4,-2.4,x,,,3,extra\n",
            ),
        ),
        make_zip(
            ("legend.csv", legend_csv), ("open.csv", 'latitude,longitude\n51.5,"-2.5\n')
        ),
        make_zip(("notes.csv.txt", "none")),
        make_zip(("folder/", "")),
        make_zip(),
        uncompressed_zip,
        uncompressed_zip,
        uncompressed_zip.replace(b"sound", b"spoil"),
        make_zip(("a.csv", valid_csv), method=zipfile.ZIP_BZIP2).replace(
            b"BZh", b"BZ?"
        ),
        uncompressed_zip[:-30],
        b"<html>not a zip</html>",
        b"",
    ]


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    """Write small datasets with many nulls, malformed values, duplicates, ties and boundary points."""
    rng = Random(seed)
    readings = list(_readings(rng))
    tables = {
        "signal_readings": (READINGS_SCHEMA, _shuffle_with_duplicates(readings, rng)),
        "signal_lines": (LINES_SCHEMA, _generate_scanner_lines(readings, rng)),
        "signal_archives": (
            ARCHIVES_SCHEMA,
            [
                (index, "same.zip", data)
                for index, data in enumerate(build_edge_case_archives())
            ],
        ),
        "coverage_lines": (LINES_SCHEMA, _generate_coverage_lines(rng)),
        "subsidy_premises": (
            to_ddl(SUBSIDY_FILE_SCHEMA),
            _shuffle_with_duplicates(list(_generate_subsidy_rows(rng)), rng),
        ),
        "grid_1km": (
            GRID_SCHEMA,
            [
                make_square(x, y)
                for x in range(352, 368)
                for y in range(194, 206)
                if rng.random() < 0.85
            ],
        ),
        "districts": (
            "ladcd string, ladnm string, cauthnm string, shape string",
            _build_district_rows(),
        ),
        **_generate_lookup_tables(rng),
    }
    for release in (RELEASE_2024, RELEASE_2025):
        tables[release.dataset] = (
            to_ddl(release.layout),
            _shuffle_with_duplicates(list(_premises(release, rng)), rng),
        )
    for name, (schema, rows) in tables.items():
        write_dataset(data_dir, name, schema, rows)
    return str(data_dir)


def _shuffle_with_duplicates(rows: list, rng: Random) -> list:
    """Shuffle the rows, duplicating a few and adding skew so that one row is about a third of the result."""
    with_duplicates = [*rows, *rng.sample(rows, 20), *[rows[7]] * (len(rows) // 2)]
    return rng.sample(with_duplicates, len(with_duplicates))


def _readings(rng: Random) -> Iterator[dict]:
    for source_file in ("a.csv", "B.csv", "é.csv"):
        latitude, longitude, rnum = 51.69, -2.58, -20
        for _ in range(150):
            latitude = latitude + rng.gauss(0, 0.003)
            longitude = longitude + rng.gauss(0, 0.006)
            rnum += rng.choice([1, 1, 1, 2, 20_000, 10**12])
            position = (round(latitude, 6), round(longitude, 6))
            row = {
                "source_file": source_file,
                "rnum": rnum,
                "delivered_at": rng.choice(_DELIVERY_TIMESTAMPS),
            }
            row["latitude"], row["longitude"] = (
                rng.choice(_INVALID_POSITIONS) if rng.random() < 0.12 else position
            )
            row["month_year"], row["hour_ref"] = rng.choice(_MONTHS), rng.choice(
                [0, 9, 23] * 5 + [-1, 24, None]
            )
            for operator in rng.sample(OPERATORS, rng.choice([2, 3, 4, 4])):
                row |= _generate_measures(operator, rng)
            yield row


def _generate_measures(operator: str, rng: Random) -> dict:
    def generate_value(measure: str, mean: float) -> object:
        # Only sinr exceeds the scanner's precision: rsrp is published rounded, and engines round ties differently.
        number = round(
            rng.gauss(mean, 8), 5 if measure == "sinr" and rng.random() < 0.1 else 1
        )
        if SCANNER_FILE_SCHEMA[measure_column(measure, operator)] == "string":
            return (
                rng.choice(_DIRTY_MEASURE_VALUES)
                if rng.random() < 0.25
                else str(number)
            )
        return (
            rng.choice([None, math.nan, -math.inf, -999.0, -0.0])
            if rng.random() < 0.1
            else number
        )

    values = {
        name: generate_value(name, mean)
        for name, mean in {"rssi": -75, "sinr": 3, "rsrp": -104, "rsrq": -13}.items()
    }
    values |= {
        "pci": rng.choice([0, 1, 2, None]),
        "add_plmn": rng.choice(_DIRTY_MEASURE_VALUES),
        "nr_mode": "NSA",
    }
    return {
        measure_column(measure, operator): value for measure, value in values.items()
    }


def _generate_scanner_lines(readings: list[dict], rng: Random) -> list[tuple]:
    header = make_csv_line(SCANNER_FILE_SCHEMA)
    valid = make_scanner_line()
    lines = [
        make_csv_line(
            ({**row, "rnum": index}.get(name) for name in SCANNER_FILE_SCHEMA),
            index % 2,
        )
        for index, row in enumerate(rng.sample(readings, 150))
    ]
    integer_cases = [
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "0000000000007",
        "-0",
        "1.0",
        "+1",
        " 1",
        "x",
    ]
    lines += [make_scanner_line(hour_ref=text) for text in integer_cases]
    lines += [
        make_scanner_line(rssi_top1_vf=text)
        for text in ["0.00001", "123456789012", "1e3", "1.", "NaN", "-"]
    ]
    lines += [
        make_scanner_line(latitude=latitude)
        for latitude in (51, 52, 51.27, "051.5", 515, 5, -51.5, None)
    ]
    lines += [
        valid,
        valid,
        "",
        header,
        valid + ",",
        valid[:-1],
        valid + '"open',
        valid + 'in"side',
        valid + " padded ",
        " ",
    ]
    return (
        make_numbered_lines("a.csv", [header, *lines])
        + make_numbered_lines("b.csv", [header, *lines[:9]])
        + make_numbered_lines("c.csv", [header])
    )


def _generate_coverage_lines(rng: Random) -> Iterator[tuple]:
    for file_name in (
        "x_BA.csv",
        "y_BA.csv",
        "x_BS.csv",
        "x_bs.csv",
        "xSN.csv",
        "x_QQ.csv",
    ):
        header = rng.sample(
            [*COVERAGE_FILE_SCHEMA, "Postcode", "extra.column", "line_no"], 10
        )
        choices = {
            "postcode_space": _POSTCODES + _MISTYPED_POSTCODES,
            "remarks": [' a, "b" ', "é", ""],
        }
        numbers = ["0", "50", "99.5", "100", "9223372036854775808", "1e1", " 5", ""]
        records = [
            make_csv_line(rng.choice(choices.get(name, numbers)) for name in header)
            for _ in range(30)
        ]
        yield from make_numbered_lines(
            file_name,
            [make_csv_line(header), *records, records[0], "", "footer", '"' + "," * 9],
        )


def _premises(release: Release, rng: Random) -> Iterator[dict]:
    for row_no in range(400):
        uprn = rng.randrange(300)
        # Seed half of the rows by UPRN so that their values match across both releases.
        row_rng = Random(uprn) if rng.random() < 0.5 else rng
        postcode = row_rng.choice(_POSTCODES * 2 + _MISTYPED_POSTCODES)
        yield {
            "uprn": uprn,
            "row_no": row_no,
            "postcode": postcode,
            DISTRICT_CODE: _pick_district(postcode, row_rng),
            DISTRICT_NAME: row_rng.choice(["Vale, The"] * 18 + ["VALE, THE", None]),
            STATUS: row_rng.choice(_STATUSES),
            release.coverage_date: row_rng.choice(
                [None, None, date(2025, 3, 31), date(2025, 4, 1), date(2026, 12, 31)]
            ),
            **{
                flag: (
                    None
                    if postcode == "ZZ5 1AA"
                    else row_rng.choice([True, False, False, None])
                )
                for flag in FLAGS
            },
            **{
                column: row_rng.choice(_NAMES) for column in release.name_lists.values()
            },
        }


def _pick_district(postcode: str | None, rng: Random) -> str | None:
    """Return a district determined by the postcode 90% of the time, and a random one otherwise."""
    return (rng if rng.random() < 0.1 else Random(str(postcode))).choice(
        _DISTRICT_CODES
    )


def _generate_subsidy_rows(rng: Random) -> Iterator[tuple]:
    column_choices = (
        [*range(60), None],
        _POSTCODES + _MISTYPED_POSTCODES,
        ["Vale, The", None],
        ["Lot 1"] * 4 + ["", None],
        _STATUSES,
    )
    return (tuple(map(rng.choice, column_choices)) for _ in range(500))


def _generate_lookup_tables(rng: Random) -> dict[str, tuple[str, list]]:
    point_rows, directory_rows = [], []
    for postcode in _POSTCODES:
        district = _pick_district(postcode, rng)
        location_rng = Random(rng.randrange(30))
        position = (
            round(location_rng.gauss(51.69, 0.02), 6),
            round(location_rng.gauss(-2.58, 0.04), 6),
        )
        position = rng.choice(
            [position] * 12 + [(None, -2.0), (52.0, -2.0), (99.999999, 0.0)]
        )
        # A 200 m step produces points that lie on 1 km grid lines, coincide, or are exactly 1 km apart.
        shape = point_wkb(
            357_000 + 200 * location_rng.randrange(25),
            197_000 + 200 * location_rng.randrange(25),
            rng.choice("<>"),
        )
        point_rows.append(
            (
                postcode,
                district,
                *position,
                rng.choice([shape] * 12 + [None, b"", shape[:-1]]),
            )
        )
        directory_position = rng.choice(
            [position] * 3 + [(51.5, -2.0), (None, None), (99.999999, 0.0)]
        )
        directory_rows.append(
            (
                postcode,
                *directory_position,
                rng.choice([district] * 3 + _DISTRICT_CODES[-2:]),
            )
        )
    return {
        "postcode_points": (POINTS_SCHEMA, point_rows[:-2]),
        "postcode_directory": (
            "pcds string, lat double, lon double, oslaua string",
            directory_rows[2:],
        ),
    }


def _build_district_rows() -> list[tuple]:
    hole = make_rectangle(-2.59375, 51.671875, -2.578125, 51.703125)
    shapes = [
        polygon_wkb([make_rectangle(-2.625, 51.65625, -2.5625, 51.71875), hole]),
        multipolygon_wkb(
            [
                polygon_wkb([hole], ">"),
                polygon_wkb([make_rectangle(-2.5625, 51.65625, -2.5, 51.71875)]),
            ]
        ),
        polygon_wkb(
            [[(-2.75, 51.6875), (-2.6, 51.6), (-2.61, 51.6875), (-2.6, 51.8)]], ">"
        ),
        *[polygon_wkb([make_rectangle(1, 55, 2, 56)])] * 3,
    ]
    authorities = [
        REGION_AUTHORITY,
        REGION_AUTHORITY,
        None,
        REGION_AUTHORITY,
        "North/South = 100%",
        "west of england",
    ]
    rows = zip(_DISTRICT_CODES, authorities, shapes)
    return [
        (code, f"District, {code}", authority, shape.hex())
        for code, authority, shape in rows
    ]
