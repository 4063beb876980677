"""Cleaning of raw ZIP gazetteers into ZIP centroids.

All steps are row-local filters and projections, so cleaning never shuffles.
Only the de-duplicated centroid table and the conflict check group rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.geo import haversine_km, is_finite
from airgrid.functions.geohash import with_geohash
from airgrid.functions.parsing import float32_in_range
from airgrid.operators.spatial import farthest_pairs
from airgrid.functions.zipcodes import (
    BAD_GEOPOINT,
    BAD_ZIP,
    KNOWN_BAD,
    geopoint_part,
    is_known_bad,
    padded_zip,
    zip_digits,
    zip_value,
)

CLEAN_COLUMNS = ["zip", "latitude", "longitude"]


def _checked(raw: DataFrame) -> DataFrame:
    digits = zip_digits(F.col("zip"))
    value = zip_value(digits)
    lat = geopoint_part(F.col("geopoint"), 0)
    lon = geopoint_part(F.col("geopoint"), 1)
    reason = (
        F.when(digits.isNull(), F.lit(BAD_ZIP))
        .when(is_known_bad(value), F.lit(KNOWN_BAD))
        .when(lat.isNull() | lon.isNull(), F.lit(BAD_GEOPOINT))
    )
    return raw.select(
        F.col("zip").alias("raw_zip"),
        F.col("geopoint"),
        padded_zip(value).alias("zip"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        reason.alias("reason"),
    )


def clean_gazetteer(raw: DataFrame) -> DataFrame:
    """Clean ZIP rows: ``z`` plus a five-digit ZIP (other lengths unchanged) and a centroid.

    Rows with a non-numeric ZIP, a known-bad three-digit ZIP or a malformed
    ``geopoint`` are dropped.  Repeated rows and ZIPs stay.
    """
    return _checked(raw).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def gazetteer_rejects(raw: DataFrame) -> DataFrame:
    """The rows ``clean_gazetteer`` drops, with raw ``zip``, ``geopoint`` and the first reason."""
    return _checked(raw).where(F.col("reason").isNotNull()).select(
        F.col("raw_zip").alias("zip"), "geopoint", "reason"
    )


def zip_centroids(clean: DataFrame) -> DataFrame:
    """Distinct ``(zip, latitude, longitude)`` rows; a ZIP may keep several centroids."""
    return clean.select(*CLEAN_COLUMNS).dropDuplicates()


def zip_cells(centroids: DataFrame) -> DataFrame:
    """Each centroid with ``zipgeohash``, the geohash of its 32-bit rounded coordinates."""
    rounded = centroids.withColumns({
        "__lat32": float32_in_range("latitude", 90.0),
        "__lon32": float32_in_range("longitude", 180.0),
    })
    return (with_geohash(rounded, "__lat32", "__lon32", "zipgeohash")
            .select(*CLEAN_COLUMNS, "zipgeohash"))


def centroid_conflicts(centroids: DataFrame) -> DataFrame:
    """ZIPs placed at two or more centroids, with the largest distance between two of them.

    The largest distance comes from the farthest-pair search, which never
    lists all pairs of a ZIP's centroids, so a ZIP with very many centroids
    stays cheap.  A ZIP with a non-finite coordinate gets a NaN spread.
    """
    multi = centroids.groupBy("zip").agg(
        F.count(F.lit(1)).alias("centroids"),
        F.min(is_finite(F.col("latitude")) & is_finite(F.col("longitude"))).alias("finite"),
    ).where(F.col("centroids") >= 2)
    far = farthest_pairs(centroids, "zip", "latitude", "longitude")
    spread = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return multi.join(far, "zip", "left").select(
        "zip", "centroids",
        F.when(F.col("finite"), spread).otherwise(F.lit(float("nan"))).alias("spread_km"))