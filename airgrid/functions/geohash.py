"""Geohash cells as native Spark expressions.

A geohash of length 8 is 40 bits: 20 longitude bits over [-180, 180) and 20
latitude bits over [-90, 90), interleaved longitude first and written five bits
per character.  Every bit halves an interval and is 1 when the value lies in the
upper, half-open half, so cells are half-open ``[low, high)``; +90 and +180 are
put in the last cell.  A shorter geohash is a prefix of the longer one, which is
why the exposure join hashes once at length 8 and compares prefixes.

The hash is plain column arithmetic: one cell index per axis, and a lookup table
that gives two characters for five bits of each.  The expression stays small and
inside whole-stage code generation instead of calling a Python function per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 32 geohash digits, in value order (0 to 31).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

CELL_LENGTH = 8
AXIS_BITS = 20  # bits per axis at length 8


def axis_index(value: Column, low: float, span: float, bits: int = AXIS_BITS) -> Column:
    """Index of the half-open cell ``[low + i*w, low + (i+1)*w)`` holding ``value``.

    ``w = span / 2**bits``.  The index is ``floor((value - low) * 2**bits / span)``:
    for 32-bit coordinates (the only ones hashed) ``value - low`` is exact
    unless ``value`` is a tiny negative number, and the single division can
    never round across a cell edge.  A negative value is kept below the middle
    edge, which covers the inexact case, and the result is clamped so the
    upper limit falls in the last cell.
    """
    n = 1 << bits
    v = value.cast("double")
    idx = F.floor((v - F.lit(low)) * F.lit(float(n)) / F.lit(span)).cast("long")
    top = F.when(v < F.lit(low + span / 2), F.lit(n // 2 - 1)).otherwise(F.lit(n - 1))
    return F.least(F.greatest(idx, F.lit(0).cast("long")), top.cast("long"))


PAIR_BITS = 5  # bits of each axis in two characters


def _pair(x: int, y: int) -> str:
    """The two characters that hold ``PAIR_BITS`` bits of each axis, interleaved longitude first."""
    code = 0
    for k in reversed(range(PAIR_BITS)):
        code = code << 2 | (x >> k & 1) << 1 | y >> k & 1
    return GEOHASH_ALPHABET[code >> 5] + GEOHASH_ALPHABET[code & 31]


_PAIRS = [_pair(i >> PAIR_BITS, i & (1 << PAIR_BITS) - 1) for i in range(1 << 2 * PAIR_BITS)]


def cell_from_indexes(x: Column, y: Column, length: int = CELL_LENGTH) -> Column:
    """Geohash text from a longitude index ``x`` and a latitude index ``y`` of 20 bits each.

    Two characters hold five bits of each index, so a table gives the text in four lookups.
    """
    # One parsed literal rather than one JVM call per element, so building a
    # plan that hashes several columns stays cheap on the driver.
    pairs = F.expr("array(" + ",".join(f"'{p}'" for p in _PAIRS) + ")")
    low = F.lit((1 << PAIR_BITS) - 1)

    def characters(shift: int) -> Column:
        high = F.shiftleft(F.shiftright(x, shift).bitwiseAND(low), PAIR_BITS)
        return F.get(pairs, high.bitwiseOR(F.shiftright(y, shift).bitwiseAND(low)).cast("int"))

    cell = F.concat(*map(characters, range(AXIS_BITS - PAIR_BITS, -1, -PAIR_BITS)))
    return cell if length == CELL_LENGTH else F.substr(cell, F.lit(1), F.lit(length))


def geohash8(lat: Column, lon: Column) -> Column:
    """The 8-character geohash of a latitude and longitude, null if either is null."""
    x = axis_index(lon, -180.0, 360.0)
    y = axis_index(lat, -90.0, 180.0)
    return F.when(lat.isNotNull() & lon.isNotNull(), cell_from_indexes(x, y))


def with_geohash(df: DataFrame, lat: str, lon: str, out: str = "cell") -> DataFrame:
    """Add ``out``, the 8-character geohash of columns ``lat`` and ``lon``.

    The indexes are columns of their own first, so that each is computed once per row.
    """
    # The text itself is never null, so Spark tests the coordinates where a filter or join asks for rows with a cell.
    text = F.coalesce(cell_from_indexes(F.col("__x"), F.col("__y")), F.lit(""))
    cell = F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), text)
    return (df.withColumns({"__x": axis_index(F.col(lon), -180.0, 360.0), "__y": axis_index(F.col(lat), -90.0, 180.0)})
              .withColumn(out, cell).drop("__x", "__y"))


def cell_prefix(cell: Column, precision: Column | int) -> Column:
    """The first ``precision`` characters of a geohash cell."""
    p = precision if isinstance(precision, Column) else F.lit(precision)
    return F.substr(cell, F.lit(1), p)
