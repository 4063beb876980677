"""Great-circle distance and grid cells for spatial joins.

Spark has no spatial index, so spatial matching is turned into equi-joins on
grid cells followed by an exact filter.  Two grids are used:

* a latitude/longitude grid with square cells of a given side in degrees, for
  box searches that are defined in degrees;
* a grid over unit vectors in 3-D, for nearest-neighbour searches by
  great-circle distance.  Chord length grows with great-circle distance, and
  the 3-D grid has no seam at +-180 degrees and no crowding at the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used by all distance outputs.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point on the unit sphere for a latitude and longitude in degrees."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def grid_index(value: Column, side: Column | float) -> Column:
    """Index of the grid cell ``[i * side, (i + 1) * side)`` holding ``value``."""
    s = side if isinstance(side, Column) else F.lit(side)
    return F.floor(value / s).cast("long")


def chord_for_km(km: float) -> float:
    """Chord length on the unit sphere for a great-circle distance in km."""
    return 2.0 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2.0)


def km_for_chord(chord: Column) -> Column:
    """Great-circle distance in km for a chord length on the unit sphere."""
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(chord / 2, F.lit(1.0)))


def is_finite(value: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & (value != F.lit(float("inf")))
        & (value != F.lit(float("-inf")))
    )
