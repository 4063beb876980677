"""Jobs that clean the gazetteer and build the monthly exposure table.

The exposure table answers, per ZIP, month, day/night flag, toxin and unit,
the pooled mean of all readings of the sensors that share the ZIP's geohash
prefix at the finest tier with data.  It is built in one lazy plan:

    raw readings -> typed -> sensor-month sums ----------+
                                                         +-> tier choice -> pooled means
    raw gazetteer -> clean ZIPs -> centroid cells -------+
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.parsing import month_key
from airgrid.operators import aggregates, gazetteer, tiers
from airgrid.plans import readings as reading_jobs
from airgrid.plans.sql_common import (
    BUILD_EXPOSURE_SQL,
    CLEAN_GAZETTEER_SQL,
    SENSOR_MONTH_SUMS_SQL,
    TIER_LABEL_SQL,
    ZIP_CELLS_SQL,
    ZIP_TIERS_SQL,
)
from airgrid.session import cut_lineage
from airgrid.sources.sinks import split_for_database
from airgrid.sources.tables import GAZETTEER, read_table, require_columns

# Export tables read by a default single-pattern run and by the default multi-run build.
DEFAULT_PATTERN = "*/voc_hourly_summary_*.csv"
DEFAULT_RUN_PATTERNS = ("*/voc_hourly_summary_*.csv", "*/o3_hourly_summary_*.csv",
                        "*/hourly_*_201?.csv")

SUM_INPUT_COLUMNS = ["latitude", "longitude", "date_local", "time_local", "parameter_name",
                     "units_of_measure", "sample_measurement"]


def raw_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_columns(read_table(spark, tables_dir, GAZETTEER),
                           {"zip": "string", "geopoint": "string"})


def clean_zip_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ZIPs (``z`` plus five digits where digits were lost) with numeric centroids."""
    return gazetteer.clean_gazetteer(raw_gazetteer(spark, tables_dir))


CLEAN_ZIP_GAZETTEER_SQL = CLEAN_GAZETTEER_SQL


def gazetteer_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer rows the cleaning drops, each with its first reason."""
    return gazetteer.gazetteer_rejects(raw_gazetteer(spark, tables_dir))


GAZETTEER_REJECTS_SQL = r"""
SELECT zip, geopoint, reason FROM (
  SELECT zip, geopoint,
         CASE WHEN d IS NULL THEN 'bad_zip'
              WHEN length(v) = 3 AND substr(v, 1, 1) IN ('2', '5') THEN 'known_bad'
              WHEN lat IS NULL OR lon IS NULL THEN 'bad_geopoint' END AS reason
  FROM (
    SELECT *, CASE WHEN ltrim(d, '0') = '' THEN '0' ELSE ltrim(d, '0') END AS v FROM (
      SELECT zip, geopoint,
             CASE WHEN regexp_full_match(trim(zip, ' '), '[0-9]+') THEN trim(zip, ' ') END AS d,
             CASE WHEN regexp_full_match(trim(string_split(geopoint, ',')[1], ' '),
                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND len(string_split(geopoint, ',')) >= 2 THEN 1 END AS lat,
             CASE WHEN regexp_full_match(trim(string_split(geopoint, ',')[2], ' '),
                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 END AS lon
      FROM zip_gazetteer) a) b) c
WHERE reason IS NOT NULL
"""


def centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clean centroids."""
    return gazetteer.zip_centroids(clean_zip_gazetteer(spark, tables_dir))


def zip_geohash_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct clean centroid with the geohash cell used to match it to sensors."""
    return gazetteer.zip_cells(centroids(spark, tables_dir))


ZIP_GEOHASH_CELLS_SQL = ZIP_CELLS_SQL


def zip_centroid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIPs placed at several centroids, and how far apart those centroids lie."""
    return gazetteer.centroid_conflicts(centroids(spark, tables_dir))


def _sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(aggregates.sensor_month_sums(reading_jobs.typed(spark, tables_dir)))


def build_exposure_table(spark: SparkSession, tables_dir: str,
                         tier_list=tiers.DEFAULT_TIERS) -> DataFrame:
    """The monthly exposure table from the finest geohash tier with data, per ZIP."""
    return tiers.build_exposure(zip_geohash_cells(spark, tables_dir),
                                _sums(spark, tables_dir), tier_list)


BUILD_EXPOSURE_TABLE_SQL = BUILD_EXPOSURE_SQL


def build_hidden_toxin_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure rows that complete the exposure table with toxins measured only farther away."""
    cells, sums = _groups_and_cells(spark, tables_dir)
    return tiers.hidden_toxins(cells, sums)


BUILD_HIDDEN_TOXIN_EXPOSURE_SQL = f"""
WITH g AS (SELECT * FROM ({SENSOR_MONTH_SUMS_SQL}) s WHERE sum IS NOT NULL AND cell IS NOT NULL),
z AS (SELECT * FROM ({ZIP_CELLS_SQL}) c WHERE zipgeohash IS NOT NULL),
shown AS (SELECT DISTINCT zip, toxin FROM ({BUILD_EXPOSURE_SQL}) e),
q AS (
  SELECT zip, toxin, max(p) AS precision
  FROM z, (SELECT DISTINCT cell, toxin FROM g) o, (VALUES (5), (4), (3)) t(p)
  WHERE substr(cell, 1, p) = substr(zipgeohash, 1, p) AND zip IN (SELECT zip FROM shown)
    AND (zip, toxin) NOT IN (SELECT (zip, toxin) FROM shown)
  GROUP BY zip, toxin)
SELECT z.zip, g.year, g.month, g.dayornight, g.toxin, sum(g.sum) / sum(g.counts) AS average, g.unit,
       CAST(sum(g.counts) AS BIGINT) AS counts, {TIER_LABEL_SQL} AS distance
FROM z JOIN q ON z.zip = q.zip
JOIN g ON g.toxin = q.toxin AND substr(g.cell, 1, q.precision) = substr(z.zipgeohash, 1, q.precision)
GROUP BY z.zip, g.year, g.month, g.dayornight, g.toxin, g.unit, q.precision
"""


def build_exposure_for_zips(spark: SparkSession, tables_dir: str, zips: DataFrame) -> DataFrame:
    """The rows that the exposure table has for ``zips`` (zip), without building the others."""
    cells = zip_geohash_cells(spark, tables_dir).join(zips, "zip", "left_semi")
    return tiers.build_exposure(cells, _sums(spark, tables_dir))


def pooled_means_at_precision(spark: SparkSession, tables_dir: str, p: int = 5) -> DataFrame:
    """Exposure rows with every ZIP pooled at prefix length ``p``, without tier fallback."""
    return tiers.pooled_means_at_precision(zip_geohash_cells(spark, tables_dir),
                                           _sums(spark, tables_dir), p)


def pooled_means_at_precision_sql(p: int = 5) -> str:
    """DuckDB SQL for ``pooled_means_at_precision`` at prefix length ``p``."""
    label = dict(tiers.DEFAULT_TIERS)[p]
    return f"""
SELECT z.zip, g.year, g.month, g.dayornight, g.toxin, sum(g.sum) / sum(g.counts) AS average,
       g.unit, CAST(sum(g.counts) AS BIGINT) AS counts, '{label}' AS distance
FROM ({ZIP_CELLS_SQL}) z
JOIN (SELECT * FROM ({SENSOR_MONTH_SUMS_SQL}) s WHERE sum IS NOT NULL AND cell IS NOT NULL) g
  ON z.zipgeohash IS NOT NULL AND substr(g.cell, 1, {p}) = substr(z.zipgeohash, 1, {p})
GROUP BY z.zip, g.year, g.month, g.dayornight, g.toxin, g.unit
"""


POOLED_MEANS_AT_PRECISION_SQL = pooled_means_at_precision_sql(5)


def _groups_and_cells(spark, tables_dir):
    return zip_geohash_cells(spark, tables_dir), _sums(spark, tables_dir)


def zip_match_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matched ZIP with its finest matching prefix length and tier label."""
    cells, sums = _groups_and_cells(spark, tables_dir)
    return tiers.zip_match_tiers(cells, tiers.occupied_groups(sums)).select(
        "zip", "precision", "distance")


ZIP_MATCH_TIERS_SQL = f"""
SELECT zip, precision, {TIER_LABEL_SQL} AS distance FROM ({ZIP_TIERS_SQL}) t
"""


def unmatched_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ZIPs that no sensor with a valid reading reaches, even at the coarsest tier."""
    cells, sums = _groups_and_cells(spark, tables_dir)
    return tiers.unmatched_zips(clean_zip_gazetteer(spark, tables_dir), cells, sums)


UNMATCHED_ZIPS_SQL = f"""
SELECT DISTINCT zip FROM ({CLEAN_GAZETTEER_SQL}) c
WHERE zip NOT IN (SELECT zip FROM ({ZIP_TIERS_SQL}) t)
"""


def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clean ZIPs per tier label, with ``none`` for unmatched ZIPs."""
    cells, sums = _groups_and_cells(spark, tables_dir)
    return tiers.tier_counts(clean_zip_gazetteer(spark, tables_dir), cells, sums)


TIER_COUNTS_SQL = f"""
WITH z AS (
  SELECT c.zip, coalesce({TIER_LABEL_SQL}, 'none') AS distance
  FROM (SELECT DISTINCT zip FROM ({CLEAN_GAZETTEER_SQL}) c0) c
  LEFT JOIN ({ZIP_TIERS_SQL}) t ON c.zip = t.zip)
SELECT l.distance, CAST(count(z.zip) AS BIGINT) AS zips
FROM (VALUES ('610m'), ('2.4km'), ('20km'), ('78km'), ('none')) l(distance)
LEFT JOIN z ON z.distance = l.distance
GROUP BY l.distance
"""


def zips_per_sensor_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan-out of the exposure join per used cell prefix: ZIPs served and sensor groups."""
    cells, sums = _groups_and_cells(spark, tables_dir)
    return tiers.zips_per_prefix(cells, sums)


ZIPS_PER_SENSOR_CELL_SQL = f"""
WITH g AS (SELECT * FROM ({SENSOR_MONTH_SUMS_SQL}) s WHERE sum IS NOT NULL AND cell IS NOT NULL),
t AS ({ZIP_TIERS_SQL}),
used AS (
  SELECT DISTINCT z.zip, t.precision, substr(z.zipgeohash, 1, t.precision) AS prefix
  FROM ({ZIP_CELLS_SQL}) z JOIN t ON z.zip = t.zip
  WHERE z.zipgeohash IS NOT NULL
    AND EXISTS (SELECT 1 FROM g WHERE substr(g.cell, 1, t.precision) = substr(z.zipgeohash, 1, t.precision)))
SELECT {TIER_LABEL_SQL} AS distance, prefix AS cell_prefix, count(DISTINCT zip) AS zips,
       (SELECT count(*) FROM g WHERE starts_with(g.cell, u.prefix)) AS groups
FROM used u
GROUP BY precision, prefix
"""


def zip_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ZIP of the built exposure table: tier, toxins, months covered and readings."""
    built = build_exposure_table(spark, tables_dir)
    ym = month_key()
    return built.groupBy("zip").agg(
        F.min("distance").alias("distance"),
        F.countDistinct("toxin").alias("toxins"),
        F.countDistinct("year", "month").alias("months"),
        F.min(ym).alias("first_month"),
        F.max(ym).alias("last_month"),
        F.sum("counts").cast("long").alias("counts"),
    )


ZIP_COVERAGE_SUMMARY_SQL = f"""
SELECT zip, min(distance) AS distance, count(DISTINCT toxin) AS toxins,
       count(DISTINCT CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN (year, month) END) AS months,
       min(100 * year + month) AS first_month, max(100 * year + month) AS last_month,
       CAST(sum(counts) AS BIGINT) AS counts
FROM ({BUILD_EXPOSURE_SQL}) e
GROUP BY zip
"""


def exposure_for_database(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Built exposure rows that fit the served database types, and rows set aside."""
    return split_for_database(build_exposure_table(spark, tables_dir))
