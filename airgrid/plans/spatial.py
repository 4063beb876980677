"""Jobs that place ZIP centroids relative to sensor locations.

These complement the geohash tiers: an expanding-box anchor per ZIP, the
truly nearest sensor, sensors inside a fixed box, and ZIPs that the geohash
tiers serve from far away although a sensor is close by.  All searches are
grid equi-joins (see ``airgrid.operators.spatial``); the reference SQL
beside them is brute force over all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.geohash import geohash8
from airgrid.functions.geo import haversine_km
from airgrid.functions.parsing import float32_in_range, weighted_mean
from airgrid.operators import aggregates, spatial, tiers
from airgrid.plans import exposure, readings
from airgrid.plans.sql_common import (
    CLEAN_GAZETTEER_SQL,
    SENSOR_MONTH_SUMS_SQL,
    SENSOR_POINTS_SQL,
    TIER_LABEL_SQL,
    TYPED_READINGS_WITH_RAW_SQL,
    ZIP_CELLS_SQL,
    ZIP_TIERS_SQL,
    geohash_sql,
    haversine_sql,
)
from airgrid.session import cut_lineage

# Half-side in degrees of the fixed box around each centroid.
DEFAULT_BOX_HALF_SIDE = 0.016
# A sensor this close (km) should be served from the finest tier.
EDGE_RADIUS_KM = 0.61
# Reach of the search for all sensors around a centroid.
DEFAULT_RADIUS_KM = 20.0


def _in_range(df: DataFrame, lat: str, lon: str) -> DataFrame:
    return df.where(F.col(lat).between(-90.0, 90.0) & F.col(lon).between(-180.0, 180.0))


def build_zip_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchor every clean ZIP row to a sensor point found by a doubling box.

    One row per clean gazetteer row, repeats kept; the anchor is null when no
    box up to level 19 holds a point.
    """
    clean = exposure.clean_zip_gazetteer(spark, tables_dir)
    points = readings.sensor_points(spark, tables_dir)
    return anchors_for(clean, points)


def anchors_for(clean: DataFrame, points: DataFrame) -> DataFrame:
    """Anchor rows ``zipcode, anchor_lat, anchor_long`` for clean ZIP rows and points."""
    found = spatial.expanding_box_anchors(clean, points)
    return (clean.join(found, (clean.latitude == found.lat) & (clean.longitude == found.lon), "left")
                 .select(F.col("zip").alias("zipcode"), "anchor_lat", "anchor_long"))


BUILD_ZIP_ANCHORS_SQL = f"""
WITH c AS ({CLEAN_GAZETTEER_SQL}),
p AS ({SENSOR_POINTS_SQL}),
lv AS (SELECT k, 0.001 * pow(2, k) AS h FROM range(0, 20) t(k)),
hits AS (
  SELECT d.latitude AS a, d.longitude AS b, lv.k, p.latitude AS plat, p.longitude AS plon
  FROM (SELECT DISTINCT latitude, longitude FROM c) d, lv, p
  WHERE d.latitude - lv.h < p.latitude AND p.latitude < d.latitude + lv.h
    AND d.longitude - lv.h < p.longitude AND p.longitude < d.longitude + lv.h),
firstk AS (SELECT a, b, min(k) AS k FROM hits GROUP BY a, b),
best AS (
  SELECT h.a, h.b, arg_max(h.plat, (h.plat, h.plon)) AS anchor_lat,
         arg_max(h.plon, (h.plat, h.plon)) AS anchor_long
  FROM hits h JOIN firstk f ON h.a = f.a AND h.b = f.b AND h.k = f.k
  GROUP BY h.a, h.b)
SELECT c.zip AS zipcode, best.anchor_lat, best.anchor_long
FROM c LEFT JOIN best ON c.latitude = best.a AND c.longitude = best.b
"""


def sensors_in_zip_box(spark: SparkSession, tables_dir: str,
                       h: float = DEFAULT_BOX_HALF_SIDE) -> DataFrame:
    """Every sensor point strictly inside the box of half-side ``h`` degrees around each centroid."""
    cents = exposure.centroids(spark, tables_dir)
    points = readings.sensor_points(spark, tables_dir).select(
        F.col("latitude").alias("sensor_lat"), F.col("longitude").alias("sensor_lon"))
    return spatial.points_in_boxes(cents, points, h).select(
        "zip", "latitude", "longitude", "sensor_lat", "sensor_lon")


SENSORS_IN_ZIP_BOX_SQL = f"""
SELECT c.zip, c.latitude, c.longitude, p.latitude AS sensor_lat, p.longitude AS sensor_lon
FROM (SELECT DISTINCT * FROM ({CLEAN_GAZETTEER_SQL}) c0) c, ({SENSOR_POINTS_SQL}) p
WHERE c.latitude - 0.016 < p.latitude AND p.latitude < c.latitude + 0.016
  AND c.longitude - 0.016 < p.longitude AND p.longitude < c.longitude + 0.016
"""


def _ranged_centroids_and_points(spark, tables_dir):
    cents = _in_range(exposure.centroids(spark, tables_dir), "latitude", "longitude")
    points = _in_range(readings.sensor_points(spark, tables_dir), "latitude", "longitude").select(
        F.col("latitude").alias("sensor_lat"), F.col("longitude").alias("sensor_lon"))
    return cents, points


def nearest_sensor_per_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest sensor point to each ZIP centroid by great-circle distance."""
    cents, points = _ranged_centroids_and_points(spark, tables_dir)
    return spatial.nearest_points(cents, points).select(
        "zip", "latitude", "longitude", "sensor_lat", "sensor_lon", "distance_km")


_RANGED = """
c AS (SELECT DISTINCT * FROM ({clean}) c0
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (SELECT * FROM ({points}) p0
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
""".format(clean=CLEAN_GAZETTEER_SQL, points=SENSOR_POINTS_SQL)

NEAREST_SENSOR_PER_ZIP_SQL = f"""
WITH {_RANGED},
d AS (SELECT c.zip, c.latitude, c.longitude, p.latitude AS sensor_lat, p.longitude AS sensor_lon,
             {haversine_sql('c.latitude', 'c.longitude', 'p.latitude', 'p.longitude')} AS distance_km
      FROM c, p)
SELECT zip, latitude, longitude,
       arg_min(sensor_lat, (distance_km, sensor_lat, sensor_lon)) AS sensor_lat,
       arg_min(sensor_lon, (distance_km, sensor_lat, sensor_lon)) AS sensor_lon,
       min(distance_km) AS distance_km
FROM d GROUP BY zip, latitude, longitude
"""


def zips_within_radius(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Every sensor point within ``radius_km`` of each ZIP centroid by great-circle distance."""
    cents, points = _ranged_centroids_and_points(spark, tables_dir)
    return spatial.points_within_km(cents, points, radius_km).select(
        "zip", "latitude", "longitude", "sensor_lat", "sensor_lon", "distance_km")


ZIPS_WITHIN_RADIUS_SQL = f"""
WITH {_RANGED},
d AS (SELECT c.zip, c.latitude, c.longitude, p.latitude AS sensor_lat, p.longitude AS sensor_lon,
             {haversine_sql('c.latitude', 'c.longitude', 'p.latitude', 'p.longitude')} AS distance_km
      FROM c, p)
SELECT * FROM d WHERE distance_km <= {DEFAULT_RADIUS_KM}
"""


def approx_nearest_sensor(spark: SparkSession, tables_dir: str, relative_error: float = 0.01,
                          error_km: float = 0.1) -> DataFrame:
    """A sensor point per centroid at most ``d * (1 + relative_error) + error_km`` away, ``d`` being the nearest's distance."""
    cents, points = _ranged_centroids_and_points(spark, tables_dir)
    return spatial.nearest_points(cents, points, relative_error=relative_error, error_km=error_km).select(
        "zip", "latitude", "longitude", "sensor_lat", "sensor_lon", "distance_km")


def anchor_nearest_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per centroid, distance to its box-search anchor next to distance to its nearest sensor."""
    cents, points = _ranged_centroids_and_points(spark, tables_dir)
    nearest = spatial.nearest_points(cents, points)
    found = spatial.expanding_box_anchors(cents, points, plat="sensor_lat", plon="sensor_lon")
    joined = nearest.join(found, (nearest.latitude == found.lat) & (nearest.longitude == found.lon),
                          "left")
    return joined.select(
        "zip", "latitude", "longitude",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("anchor_lat"),
                     F.col("anchor_long")).alias("anchor_km"),
        F.col("distance_km").alias("nearest_km"))


ANCHOR_NEAREST_GAP_SQL = f"""
WITH {_RANGED},
lv AS (SELECT k, 0.001 * pow(2, k) AS h FROM range(0, 20) t(k)),
pos AS (SELECT DISTINCT latitude, longitude FROM c),
hits AS (
  SELECT pos.latitude AS a, pos.longitude AS b, lv.k, p.latitude AS plat, p.longitude AS plon
  FROM pos, lv, p
  WHERE pos.latitude - lv.h < p.latitude AND p.latitude < pos.latitude + lv.h
    AND pos.longitude - lv.h < p.longitude AND p.longitude < pos.longitude + lv.h),
firstk AS (SELECT a, b, min(k) AS k FROM hits GROUP BY a, b),
best AS (
  SELECT h.a, h.b, arg_max(h.plat, (h.plat, h.plon)) AS anchor_lat,
         arg_max(h.plon, (h.plat, h.plon)) AS anchor_long
  FROM hits h JOIN firstk f ON h.a = f.a AND h.b = f.b AND h.k = f.k
  GROUP BY h.a, h.b),
near AS (
  SELECT c.zip, c.latitude, c.longitude,
         min({haversine_sql('c.latitude', 'c.longitude', 'p.latitude', 'p.longitude')}) AS nearest_km
  FROM c, p GROUP BY c.zip, c.latitude, c.longitude)
SELECT n.zip, n.latitude, n.longitude,
       {haversine_sql('n.latitude', 'n.longitude', 'best.anchor_lat', 'best.anchor_long')} AS anchor_km,
       n.nearest_km
FROM near n LEFT JOIN best ON n.latitude = best.a AND n.longitude = best.b
"""


def zips_missed_across_edge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIPs served from a coarse tier, or not at all, although a sensor lies within 610 m."""
    # One pass over the readings gives both the sensor positions and the groups that choose the tiers.
    sums = cut_lineage(aggregates.sensor_month_sums(readings.typed(spark, tables_dir), keep=("lat", "lon")))
    groups = tiers.occupied_groups(sums)
    positions = groups.select(F.col("lat").cast("double").alias("sensor_lat"),
                              F.col("lon").cast("double").alias("sensor_lon")).distinct()
    cells = exposure.zip_geohash_cells(spark, tables_dir)
    close = spatial.points_within_km(cells.select("zip", "latitude", "longitude"), positions,
                                     EDGE_RADIUS_KM)
    nearest = close.groupBy("zip").agg(F.min("distance_km").alias("nearest_km"))
    chosen = tiers.zip_match_tiers(cells, groups)
    return (nearest.join(chosen, "zip", "left")
                   .where(F.col("distance").isNull() | (F.col("distance") != F.lit("610m")))
                   .select("zip", "distance", "nearest_km"))


ZIPS_MISSED_ACROSS_EDGE_SQL = f"""
WITH pos AS (SELECT DISTINCT CAST(lat AS DOUBLE) AS slat, CAST(lon AS DOUBLE) AS slon
             FROM ({TYPED_READINGS_WITH_RAW_SQL}) t WHERE cell IS NOT NULL AND reading IS NOT NULL),
z AS ({ZIP_CELLS_SQL}),
near AS (SELECT z.zip, min({haversine_sql('z.latitude', 'z.longitude', 'pos.slat', 'pos.slon')}) AS nearest_km
         FROM z, pos GROUP BY z.zip),
t AS ({ZIP_TIERS_SQL})
SELECT near.zip, {TIER_LABEL_SQL} AS distance, near.nearest_km
FROM near LEFT JOIN t ON near.zip = t.zip
WHERE near.nearest_km <= 0.61 AND (t.precision IS NULL OR t.precision <> 6)
"""


def anchor_exposure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means per ZIP from the cell of its anchor sensor instead of the geohash tiers."""
    anchors = build_zip_anchors(spark, tables_dir)
    groups = tiers.occupied_groups(exposure._sums(spark, tables_dir))
    return anchor_exposure(anchors, groups)


def anchor_exposure(anchors: DataFrame, groups: DataFrame) -> DataFrame:
    """Pool the sensor groups of each ZIP's anchor cells into monthly means."""
    cells = (anchors.where(F.col("anchor_lat").isNotNull() & F.col("anchor_long").isNotNull())
             .select("zipcode", geohash8(float32_in_range("anchor_lat", 90.0),
                                         float32_in_range("anchor_long", 180.0)).alias("cell"))
             .where(F.col("cell").isNotNull())
             .distinct())
    keys = tiers.GROUP_KEYS
    per_cell = groups.groupBy("cell", *keys).agg(F.sum("sum").alias("sum"),
                                                 F.sum("counts").alias("counts"))
    return (cells.join(per_cell, "cell")
                 .groupBy("zipcode", *keys)
                 .agg(F.sum("sum").alias("sum"), F.sum("counts").cast("long").alias("counts"))
                 .select("zipcode", *keys, weighted_mean(F.col("sum"), F.col("counts")).alias("average"),
                         "counts"))


ANCHOR_EXPOSURE_TABLE_SQL = f"""
WITH a AS (SELECT DISTINCT zipcode,
             {geohash_sql("CAST(CAST(anchor_lat AS FLOAT) AS DOUBLE)", "CAST(CAST(anchor_long AS FLOAT) AS DOUBLE)")} AS cell
           FROM ({BUILD_ZIP_ANCHORS_SQL}) x
           WHERE anchor_lat IS NOT NULL AND anchor_long IS NOT NULL
             AND CAST(anchor_lat AS FLOAT) BETWEEN -90 AND 90
             AND CAST(anchor_long AS FLOAT) BETWEEN -180 AND 180),
g AS (SELECT * FROM ({SENSOR_MONTH_SUMS_SQL}) s WHERE sum IS NOT NULL AND cell IS NOT NULL)
SELECT a.zipcode, g.year, g.month, g.dayornight, g.toxin, g.unit,
       sum(g.sum) / sum(g.counts) AS average, CAST(sum(g.counts) AS BIGINT) AS counts
FROM a JOIN g ON a.cell = g.cell
GROUP BY a.zipcode, g.year, g.month, g.dayornight, g.toxin, g.unit
"""
