"""Bounding boxes and default regions for jobs."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """A bounding box in WGS84 degrees. Omit ``west`` and ``east`` to define a latitude band."""

    south: float
    north: float
    west: float | None = None
    east: float | None = None

    def __post_init__(self) -> None:
        if (self.west is None) != (self.east is None):
            raise ValueError("Give both west and east, or neither.")
        if self.south > self.north or (self.west is not None and self.west > self.east):
            raise ValueError(f"{self} has its bounds the wrong way around.")

    def contains(
        self,
        latitude: Column | str = "latitude",
        longitude: Column | str = "longitude",
        *,
        edges: bool = True,
    ) -> Column:
        """Return a predicate for whether a point is in the box: false for NaN, null for a missing coordinate.

        Uses simple comparisons so the predicate can be pushed down to Parquet and CSV scans.
        """
        in_lat_range = _between(latitude, self.south, self.north, edges)
        return (
            in_lat_range
            if self.west is None
            else in_lat_range & _between(longitude, self.west, self.east, edges)
        )

    def encloses(self, other: "Box") -> bool:
        """Return whether this box fully contains ``other``."""
        covers_lon_range = self.west is None or (
            other.west is not None
            and self.west <= other.west
            and other.east <= self.east
        )
        return (
            covers_lon_range and self.south <= other.south and other.north <= self.north
        )

    def overlaps(
        self, south: Column, north: Column, west: Column, east: Column
    ) -> Column:
        """Return a predicate for whether the given bounds intersect this box, including its edges."""
        lat_overlaps = (south <= self.north) & (north >= self.south)
        return (
            lat_overlaps
            if self.west is None
            else lat_overlaps & (west <= self.east) & (east >= self.west)
        )


def _between(value: Column | str, low: float, high: float, edges: bool) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return value.between(low, high) if edges else (value > low) & (value < high)


# Positions outside this box are invalid GPS fixes. Positions inside it are referred to as "located".
VALID_LOCATION_BOX = Box(49.0, 61.0, -9.0, 2.0)
# Matches no valid latitude, so an extract with this box only counts the records and resolves their types.
EMPTY_BOX = Box(math.inf, math.inf)

# The default region: bounding boxes, national grid tile, district codes, combined authority and postcode areas.
REGION_BOX = Box(51.27, 51.9, -3.021, -2.252)
WIDE_BOX = Box(51.0, 52.0, -3.0, -1.0)
LATITUDE_BAND = Box(51.0, 52.0)
REGION_TILE = "ST"
REGION_DISTRICTS = ("E06000022", "E06000023", "E06000024", "E06000025")
REGION_AUTHORITY = "West of England"
REGION_POSTCODE_AREAS = ("BA", "BS", "GL", "SN")
