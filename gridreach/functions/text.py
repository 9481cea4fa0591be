"""String formatting for numbers, points, labels and postcodes."""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
# A number format with enough decimal places for any double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 340


def decimal_text(number: Column) -> Column:
    """Format a double as a short decimal that round-trips, without scientific notation: '51.5', '-2.0', '0.00001'."""
    text = number.cast("string")
    return F.when(
        text.contains("E"),
        F.call_function("format_number", number, F.lit(_FULL_PRECISION_FORMAT)),
    ).otherwise(text)


def geo_point_text(latitude: Column, longitude: Column) -> Column:
    """Format a point as '{lat, lon}' for maps on open data portals; null if either coordinate is null."""
    return F.concat(
        F.lit("{"),
        decimal_text(latitude),
        F.lit(", "),
        decimal_text(longitude),
        F.lit("}"),
    )


def _wkt_position(x: Column, y: Column) -> Column:
    return F.regexp_replace(
        F.concat(decimal_text(x), F.lit(" "), decimal_text(y)), r"\.0\b", ""
    )


def point_wkt(x: Column, y: Column) -> Column:
    """Format a point as well-known text (WKT), e.g. 'POINT (-3 51.5023)'."""
    return F.concat(F.lit("POINT ("), _wkt_position(x, y), F.lit(")"))


def polygon_wkt(ring: Column) -> Column:
    """Format an exterior ring, given as an array of (x, y) structs, as a WKT polygon."""
    positions = F.transform(
        ring, lambda vertex: _wkt_position(vertex["x"], vertex["y"])
    )
    return F.concat(F.lit("POLYGON (("), F.array_join(positions, ", "), F.lit("))"))


def text_array(texts: Iterable[str]) -> Column:
    """Build a string array literal. Unlike ``lit`` on a list, this makes one JVM call and is typed when empty."""
    literals = ", ".join(f"X'{text.encode().hex()}'" for text in texts)
    return F.expr(f"CAST(array({literals}) AS ARRAY<STRING>)")


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_remove(
        F.array(
            *(
                F.when(condition, name).otherwise("")
                for name, condition in conditions.items()
            )
        ),
        "",
    )


def postcode_key(postcode: Column) -> Column:
    """Build a join key for mistyped postcodes by removing spaces and no-break spaces and uppercasing ASCII letters."""
    return F.translate(
        postcode, f"{string.ascii_lowercase} {NO_BREAK_SPACE}", string.ascii_uppercase
    )
