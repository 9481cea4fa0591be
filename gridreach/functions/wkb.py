"""Encoding and decoding of 2D well-known binary (WKB) geometry.

Point encoding runs for every reading, so it uses built-in Spark functions. Decoding is only needed for lookup
tables (squares, postcodes, districts) and processes one Arrow batch at a time.
"""

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

POINT, POLYGON, MULTIPOLYGON = 1, 3, 6

# A geometry starts with a byte-order mark and a 4-byte type code. Counts take 4 bytes and coordinates 8.
_BYTE_ORDERS = {b"\x00": ">", b"\x01": "<"}
_HEADER_BYTES = 5
_COUNT_BYTES = 4
_VERTEX_BYTES = 16
_VERTEX = pa.struct([(axis, pa.float64()) for axis in ("x", "y")])
_RING = pa.list_(_VERTEX)


def point_wkb(x: str, y: str) -> Column:
    """Encode the columns named ``x`` and ``y`` as a little-endian WKB point; null unless both are finite."""
    _, little_endian = _build_prefixes(POINT)
    # Latin-1 has one character per byte, so reversing the string reverses the bytes: x comes first, little-endian.
    big_endian_yx = (
        f"decode({_double_to_bytes_sql(y)} || {_double_to_bytes_sql(x)}, 'ISO-8859-1')"
    )
    return F.expr(
        f"X'{little_endian.hex()}' || encode(reverse({big_endian_yx}), 'ISO-8859-1')"
    )


def _decoder_udf(
    return_type: pa.DataType,
) -> Callable[[Callable], Callable[..., Column]]:
    """Wrap a decoder as a nondeterministic Arrow UDF so Spark does not re-evaluate it for each filter on its result."""
    return lambda decode: F.arrow_udf(
        decode, from_arrow_type(return_type)
    ).asNondeterministic()


@_decoder_udf(_VERTEX)
def read_point(wkb: pa.Array) -> pa.Array:
    """Decode a WKB point into an (x, y) struct; null for an empty point or any other input."""
    vertices = _read_vertices_after_prefix(wkb, POINT)
    points = pc.list_element(
        pc.if_else(pc.equal(vertices.value_lengths(), 1), vertices, None), 0
    )
    return pc.if_else(pc.and_(*map(pc.is_finite, points.flatten())), points, None)


@_decoder_udf(_RING)
def read_outline(wkb: pa.Array) -> pa.Array:
    """Decode a WKB polygon without holes into an array of (x, y). Any other non-null input fails the job."""
    exterior_rings = _read_vertices_after_prefix(wkb, POLYGON, 1, skip=_COUNT_BYTES)
    if invalid_wkb := wkb.filter(exterior_rings.is_null()).drop_null():
        raise ValueError(
            f"Not a 2D WKB polygon with one ring: {invalid_wkb[0].as_py().hex()}"
        )
    return exterior_rings


@_decoder_udf(pa.list_(_RING))
def read_rings(wkb: pa.Array) -> pa.Array:
    """Decode all rings of a WKB polygon or multipolygon into arrays of (x, y). Other non-null input fails the job."""
    return pa.array(
        [
            None if geometry is None else list(_read_rings(geometry))
            for geometry in wkb.to_pylist()
        ],
        pa.list_(_RING),
    )


def _double_to_bytes_sql(column: str) -> str:
    """Build SQL that encodes a finite double as big-endian IEEE 754: 1 sign, 11 exponent and 52 fraction bits."""
    magnitude = f"IF(abs({column}) < double('inf'), abs({column}), NULL)"
    # log2 can round the wrong way near a power of two, so compare the value with the nearest power.
    nearest_exponent = f"rint(log2({magnitude}))"
    exponent = f"greatest({nearest_exponent} - int({magnitude} < power(2, {nearest_exponent})), -1022)"
    # Use the reciprocal because a direct comparison with zero misses the sign of -0.0.
    sign = f"shiftleft(bigint(power({column}, -1) < 0), 63)"
    bits = f"{sign} + shiftleft(bigint({exponent} + 1022), 52) + bigint({magnitude} / power(2, {exponent} - 52))"
    return f"unhex(lpad(hex({bits}), 16, '0'))"


def _build_prefixes(*header_values: int) -> list[bytes]:
    """Return the big-endian and little-endian prefixes: a byte-order mark followed by ``header_values`` as uint32."""
    return [
        mark + struct.pack(f"{byte_order}{len(header_values)}I", *header_values)
        for mark, byte_order in _BYTE_ORDERS.items()
    ]


def _read_vertices_after_prefix(
    wkb: pa.Array, *header_values: int, skip: int = 0
) -> pa.ListArray:
    """Decode everything after the expected prefix and ``skip`` more bytes as vertices; null for non-matching input."""
    big_endian, little_endian = _build_prefixes(*header_values)
    geometries = wkb.cast(pa.binary()).fill_null(b"")
    is_big_endian, is_little_endian = (
        np.asarray(pc.starts_with(geometries, prefix))
        for prefix in (big_endian, little_endian)
    )
    payloads = pc.binary_replace_slice(geometries, 0, len(big_endian) + skip, b"")
    counts, trailing_bytes = np.divmod(
        np.asarray(pc.binary_length(payloads)), _VERTEX_BYTES
    )
    counts[~(is_big_endian | is_little_endian) | (trailing_bytes > 0)] = 0

    coordinates = np.frombuffer(
        b"".join(payloads.filter(counts > 0).to_pylist()), "<f8"
    )
    coordinates = np.where(
        np.repeat(is_big_endian, 2 * counts), coordinates.byteswap(), coordinates
    )
    vertices = pa.StructArray.from_arrays(
        [coordinates[0::2], coordinates[1::2]], type=_VERTEX
    )
    return pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()), vertices, mask=pa.array(counts == 0)
    )


def _read_header(
    wkb: bytes, offset: int, allowed_types: tuple[int, ...]
) -> tuple[str, int, int]:
    """Read the byte order, type code and part count at ``offset``. The type must be in ``allowed_types``."""
    byte_order = _BYTE_ORDERS.get(wkb[offset : offset + 1])
    geometry_type, num_parts = (
        struct.unpack_from(byte_order + "2I", wkb, offset + 1)
        if byte_order
        else (None, 0)
    )
    if geometry_type not in allowed_types:
        raise ValueError(
            f"Not a 2D WKB polygon: {wkb[offset : offset + _HEADER_BYTES].hex()}"
        )
    return byte_order, geometry_type, num_parts


def _read_rings(wkb: bytes) -> Iterator[list[tuple[float, float]]]:
    _, geometry_type, num_parts = _read_header(wkb, 0, (POLYGON, MULTIPOLYGON))
    num_polygons, offset = (
        (num_parts, _HEADER_BYTES + _COUNT_BYTES)
        if geometry_type == MULTIPOLYGON
        else (1, 0)
    )
    for _ in range(num_polygons):
        byte_order, _, num_rings = _read_header(wkb, offset, (POLYGON,))
        offset += _HEADER_BYTES + _COUNT_BYTES
        for _ in range(num_rings):
            (num_vertices,) = struct.unpack_from(byte_order + "I", wkb, offset)
            start = offset + _COUNT_BYTES
            offset = offset + _COUNT_BYTES + _VERTEX_BYTES * num_vertices
            yield list(struct.iter_unpack(byte_order + "2d", wkb[start:offset]))
