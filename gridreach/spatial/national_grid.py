"""Conversion between WGS84 degrees and British National Grid metres (EPSG:27700), run as generated JVM code.

The conversion is a seven-parameter Helmert transformation between the two datums and a transverse Mercator projection,
using the constants and series that Ordnance Survey publishes in its guide to coordinate systems. Each direction is a
short list of SQL steps whose temporary columns start with an underscore.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.operators.columns import with_columns_no_pushdown
from gridreach.regions import VALID_LOCATION_BOX

TransformStep = Mapping[str, str]


@dataclass(frozen=True)
class Ellipsoid:
    """A reference ellipsoid defined by its semi-major and semi-minor axes in metres."""

    a: float
    b: float

    @property
    def e2(self) -> float:
        """The eccentricity squared."""
        return 1 - (self.b / self.a) ** 2

    @property
    def n(self) -> float:
        """The third flattening."""
        return (self.a - self.b) / (self.a + self.b)


WGS84 = Ellipsoid(6378137.0, 6356752.314245179)
AIRY = Ellipsoid(6377563.396, 6356256.909)

# Position-vector Helmert parameters from WGS84 to OSGB36, in metres, parts per million and arc seconds.
TRANSLATION = (-446.448, 125.157, -542.060)
SCALE_PPM = 20.4894
ROTATION = (-0.1502, -0.2470, -0.8421)

# Projection parameters: central meridian scale factor, true origin in degrees, and its grid position in metres.
CENTRAL_SCALE = 0.9996012717
ORIGIN_LATITUDE, ORIGIN_LONGITUDE = 49.0, -2.0
FALSE_EASTING = 400_000.0
FALSE_NORTHING = -100_000.0

# Coefficients c of the scaled meridian arc length: c[0] phi - c[1] sin(2 phi) + c[2] sin(4 phi) - c[3] sin(6 phi).
_MERIDIAN_ARC_COEFFICIENTS = [
    AIRY.b * CENTRAL_SCALE * factor
    for factor in (
        1 + AIRY.n + 5 / 4 * (AIRY.n**2 + AIRY.n**3),
        3 / 2 * (AIRY.n + AIRY.n**2) + 21 / 16 * AIRY.n**3,
        15 / 16 * (AIRY.n**2 + AIRY.n**3),
        35 / 48 * AIRY.n**3,
    )
]
_EQUATOR_NORTHING = FALSE_NORTHING - (
    _MERIDIAN_ARC_COEFFICIENTS[0] * math.radians(ORIGIN_LATITUDE)
    + sum(
        (-1) ** k
        * _MERIDIAN_ARC_COEFFICIENTS[k]
        * math.sin(2 * k * math.radians(ORIGIN_LATITUDE))
        for k in (1, 2, 3)
    )
)


def to_national_grid(
    points: DataFrame, latitude_col: str = "latitude", longitude_col: str = "longitude"
) -> DataFrame:
    """Add ``easting`` and ``northing``. Both are null for points without a valid location."""
    has_valid_location = VALID_LOCATION_BOX.contains(latitude_col, longitude_col)
    input_df = points.withColumns(
        {
            "_phi": F.when(has_valid_location, F.radians(latitude_col)),
            "_lambda": F.radians(longitude_col),
        }
    )
    steps = [
        *_to_cartesian(WGS84),
        _rotate_and_scale(+1),
        _translate(+1),
        *_to_geodetic(AIRY),
        *_project(),
    ]
    return _apply_steps(input_df, steps).drop("_phi", "_lambda")


def to_wgs84(
    points: DataFrame, easting_col: str = "easting", northing_col: str = "northing"
) -> DataFrame:
    """Add ``latitude`` and ``longitude``. This is the inverse of :func:`to_national_grid`."""
    input_df = points.withColumns(
        {
            "_east": F.col(easting_col) - FALSE_EASTING,
            "_arc": F.col(northing_col) - _EQUATOR_NORTHING,
        }
    )
    degrees_step = {"latitude": "degrees(atan(_tan))", "longitude": "degrees(_lambda)"}
    steps = [
        *_unproject(),
        *_to_cartesian(AIRY),
        _translate(-1),
        _rotate_and_scale(-1),
        *_to_geodetic(WGS84),
        degrees_step,
    ]
    return _apply_steps(input_df, steps).drop("_east", "_arc")


def _apply_steps(df: DataFrame, steps: Sequence[TransformStep]) -> DataFrame:
    *intermediate_steps, final_step = [
        {name: F.expr(sql) for name, sql in step.items()} for step in steps
    ]
    for step in intermediate_steps:
        df = df.withColumns(step)
    return with_columns_no_pushdown(df, final_step).drop(
        *{name for step in intermediate_steps for name in step}
    )


def _to_cartesian(ellipsoid: Ellipsoid) -> list[TransformStep]:
    """Convert latitude ``_phi`` and longitude ``_lambda``, at height 0, to earth-centred ``_x``, ``_y`` and ``_z``."""
    transverse_radius = (
        f"{ellipsoid.a}D / sqrt(1 - {ellipsoid.e2}D * sin(_phi) * sin(_phi))"
    )
    return [
        {
            "_x": f"{transverse_radius} * cos(_phi) * cos(_lambda)",
            "_y": f"{transverse_radius} * cos(_phi) * sin(_lambda)",
            "_z": f"{transverse_radius} * sin(_phi) * {1 - ellipsoid.e2}D",
        }
    ]


def _rotate_and_scale(direction: int) -> TransformStep:
    scale = (1 + SCALE_PPM / 1e6) ** direction
    rx, ry, rz = (
        direction * math.radians(arc_seconds / 3600) for arc_seconds in ROTATION
    )
    return {
        "_x": f"_x * {scale}D - _y * {rz}D + _z * {ry}D",
        "_y": f"_y * {scale}D - _z * {rx}D + _x * {rz}D",
        "_z": f"_z * {scale}D - _x * {ry}D + _y * {rx}D",
    }


def _translate(direction: int) -> TransformStep:
    return {
        axis: f"{axis} + {direction * shift}D"
        for axis, shift in zip(("_x", "_y", "_z"), TRANSLATION, strict=True)
    }


def _to_geodetic(ellipsoid: Ellipsoid) -> list[TransformStep]:
    """Convert earth-centred coordinates to ``_lambda`` and the latitude's tangent ``_tan`` using Bowring's formula."""
    axis_distance = "sqrt(_x * _x + _y * _y)"
    scaled_z = f"(_z * {ellipsoid.a / ellipsoid.b}D)"
    radius = f"sqrt(_x * _x + _y * _y + {scaled_z} * {scaled_z})"
    return [
        {
            "_p": axis_distance,
            "_sin": f"{scaled_z} / {radius}",
            "_cos": f"{axis_distance} / {radius}",
        },
        {
            "_lambda": "atan2(_y, _x)",
            "_tan": f"(_z + {ellipsoid.e2 * ellipsoid.a**2 / ellipsoid.b}D * _sin * _sin * _sin)"
            f" / (_p - {ellipsoid.e2 * ellipsoid.a}D * _cos * _cos * _cos)",
        },
    ]


def _curvature() -> TransformStep:
    """Derive the squared tangent, cosine, scaled transverse radius of curvature and eta squared from ``_tan``."""
    cos_squared = "(1 / (1 + _tan * _tan))"
    return {
        "_t2": "_tan * _tan",
        "_cos": f"sqrt({cos_squared})",
        "_nu": f"{AIRY.a * CENTRAL_SCALE}D / sqrt(1 - {AIRY.e2}D * (1 - {cos_squared}))",
        "_eta2": f"{AIRY.e2 / (1 - AIRY.e2)}D * {cos_squared}",
    }


def _project() -> list[TransformStep]:
    """Project to transverse Mercator using series in ``_w``, the angle from the central meridian along the parallel."""
    return [
        _curvature(),
        {
            "_w": f"(_lambda - radians({ORIGIN_LONGITUDE}D)) * _cos",
            "_sin2": "2 * _tan / (1 + _t2)",
            "_cos2": "(1 - _t2) / (1 + _t2)",
        },
        {
            "easting": f"""{FALSE_EASTING}D + _nu * _w * (1 + _w * _w * (
                (1 + _eta2 - _t2) / 6
                + _w * _w * (5 - 18 * _t2 + _t2 * _t2 + 14 * _eta2 - 58 * _t2 * _eta2) / 120))""",
            "northing": f"""{_EQUATOR_NORTHING}D + {_MERIDIAN_ARC_COEFFICIENTS[0]}D * atan(_tan)
                - _sin2 * ({_MERIDIAN_ARC_COEFFICIENTS[1]}D - {_MERIDIAN_ARC_COEFFICIENTS[2]}D * 2 * _cos2 + {_MERIDIAN_ARC_COEFFICIENTS[3]}D * (4 * _cos2 * _cos2 - 1))
                + _nu * _tan * _w * _w * (0.5D + _w * _w * (
                    (5 - _t2 + 9 * _eta2) / 24
                    + _w * _w * (61 - 58 * _t2 + _t2 * _t2) / 720))""",
        },
    ]


def _unproject() -> list[TransformStep]:
    """Invert the projection from the footpoint latitude ``_foot``, where the central meridian has the point's northing."""
    n = AIRY.n
    rectifying_latitude = f"(_arc / {_MERIDIAN_ARC_COEFFICIENTS[0]}D)"
    return [
        {
            "_foot": f"""{rectifying_latitude} + {3 / 2 * n - 27 / 32 * n**3}D * sin(2 * {rectifying_latitude})
                + {21 / 16 * n**2}D * sin(4 * {rectifying_latitude}) + {151 / 96 * n**3}D * sin(6 * {rectifying_latitude})"""
        },
        {"_tan": "tan(_foot)"},
        _curvature(),
        {"_w": "_east / _nu"},
        {
            "_phi": """_foot - _tan * (1 + _eta2) * _w * _w * (0.5D - _w * _w * (
                (5 + 3 * _t2 + _eta2 - 9 * _t2 * _eta2) / 24
                - _w * _w * (61 + 90 * _t2 + 45 * _t2 * _t2) / 720))""",
            "_lambda": f"""radians({ORIGIN_LONGITUDE}D) + _w / _cos * (1 - _w * _w * (
                (1 + _eta2 + 2 * _t2) / 6 - _w * _w * (
                    (5 + 28 * _t2 + 24 * _t2 * _t2) / 120
                    - _w * _w * (61 + _t2 * (662 + _t2 * (1320 + 720 * _t2))) / 5040)))""",
        },
    ]
