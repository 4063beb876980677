"""Jobs over the raw hourly readings: typing, validation, catalogs and monthly sums.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame.  The ``*_SQL`` constants restate a job's result in
DuckDB SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.parsing import finite_or_null, local_date, site_id
from airgrid.operators import aggregates, readings
from airgrid.plans.sql_common import (
    SENSOR_MONTH_SUMS_SQL,
    SENSOR_POINTS_SQL,
    TYPED_READINGS_WITH_RAW_SQL,
)
from airgrid.sources.readings import CORE_READING_COLUMNS, RAW_READING_TYPES
from airgrid.sources.tables import READINGS, read_table, require_columns


def raw_readings(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """The raw readings table with the named columns (all of them by default)."""
    df = read_table(spark, tables_dir, READINGS)
    if columns is None:
        return df
    return require_columns(df, {c: RAW_READING_TYPES[c] for c in columns})


def typed(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    needed = sorted({"latitude", "longitude", "date_local", "time_local", "parameter_name",
                     "units_of_measure", "sample_measurement", *keep})
    return readings.typed_readings(raw_readings(spark, tables_dir, needed), keep=keep)


def typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hourly readings: cell, 32-bit coordinates, date parts, hour, day flag, reading."""
    return typed(spark, tables_dir)


TYPED_READINGS_SQL = f"""
SELECT cell, lat, lon, year, month, hour, dayornight_hour AS dayornight, toxin, unit, reading
FROM ({TYPED_READINGS_WITH_RAW_SQL}) t
"""


def sensor_month_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial monthly sum and count of valid readings per sensor cell and month keys."""
    return aggregates.sensor_month_sums(typed(spark, tables_dir))


SENSOR_MONTH_SUMS = SENSOR_MONTH_SUMS_SQL


def sensor_geohash_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monitor site position with its geohash cell and its number of rows."""
    t = typed(spark, tables_dir, keep=("state_code", "county_code", "site_num"))
    return (t.where(F.col("cell").isNotNull())
             .groupBy(site_id().alias("site"), "lat", "lon", "cell")
             .agg(F.count(F.lit(1)).alias("rows"))
             .select("site", "lat", "lon", "cell", "rows"))


SENSOR_GEOHASH_CELLS_SQL = f"""
SELECT state_code || '-' || county_code || '-' || site_num AS site, lat, lon, cell,
       count(*) AS rows
FROM ({TYPED_READINGS_WITH_RAW_SQL}) t
WHERE cell IS NOT NULL
GROUP BY ALL
"""


def sensor_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sensor positions in 64 bits, neither coordinate null nor NaN."""
    raw = raw_readings(spark, tables_dir, ["latitude", "longitude"])
    return (raw.select(finite_or_null("latitude").alias("latitude"),
                       finite_or_null("longitude").alias("longitude"))
               .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .distinct())


DISTINCT_SENSOR_POINTS_SQL = SENSOR_POINTS_SQL


def dedupe_overlapping_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with copies that differ only in ``source_file`` collapsed to one row."""
    raw = raw_readings(spark, tables_dir, list(RAW_READING_TYPES))
    return readings.drop_overlapping_copies(raw)


DEDUPE_OVERLAPPING_READINGS_SQL = f"""
SELECT {', '.join(c for c in RAW_READING_TYPES if c != 'source_file')}, min(source_file) AS source_file
FROM hourly_readings
GROUP BY ALL
"""


def quarantine_invalid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot feed the monthly aggregate, each with its first failing reason."""
    bad, _ = readings.quarantine_split(raw_readings(spark, tables_dir, CORE_READING_COLUMNS))
    return bad


_REASON_SQL = """
CASE WHEN cell IS NULL THEN 'bad_coordinates'
     WHEN year IS NULL THEN 'bad_date'
     WHEN hour IS NULL THEN 'bad_time'
     WHEN reading IS NULL THEN 'no_reading' END
"""

QUARANTINE_INVALID_READINGS_SQL = f"""
SELECT {', '.join(CORE_READING_COLUMNS)}, reason
FROM (SELECT *, {_REASON_SQL} AS reason FROM ({TYPED_READINGS_WITH_RAW_SQL}) t) q
WHERE reason IS NOT NULL
"""


def reading_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, rows read and rows failing each validation reason."""
    return readings.validation_report(raw_readings(spark, tables_dir, CORE_READING_COLUMNS))


READING_VALIDATION_REPORT_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE reason = 'bad_coordinates') AS bad_coordinates,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE reason = 'no_reading') AS no_reading,
       count(*) FILTER (WHERE reason IS NULL) AS valid
FROM (SELECT *, {_REASON_SQL} AS reason FROM ({TYPED_READINGS_WITH_RAW_SQL}) t) q
GROUP BY source_file
"""


def unit_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxins reported in two or more units, with rows and sites per unit."""
    t = typed(spark, tables_dir, keep=("state_code", "county_code", "site_num"))
    per_unit = (t.where(F.col("reading").isNotNull())
                 .groupBy("toxin", "unit")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.countDistinct("state_code", "county_code", "site_num").alias("sites")))
    multi = (per_unit.where(F.col("unit").isNotNull()).groupBy("toxin")
             .agg(F.count(F.lit(1)).alias("__units")).where(F.col("__units") >= 2))
    return per_unit.join(multi.select("toxin"), "toxin", "left_semi").select(
        "toxin", "unit", "rows", "sites")


UNIT_CONFLICTS_SQL = f"""
WITH u AS (
  SELECT toxin, unit, count(*) AS rows,
         count(DISTINCT (state_code, county_code, site_num)) AS sites
  FROM ({TYPED_READINGS_WITH_RAW_SQL}) t WHERE reading IS NOT NULL GROUP BY toxin, unit)
SELECT * FROM u WHERE toxin IN (
  SELECT toxin FROM u WHERE unit IS NOT NULL GROUP BY toxin HAVING count(*) >= 2)
"""


def colocated_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells shared by two or more monitor sites, with each site's rows in the cell."""
    t = typed(spark, tables_dir, keep=("state_code", "county_code", "site_num"))
    per_site = (t.where(F.col("cell").isNotNull())
                 .groupBy("cell", site_id().alias("site"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    shared = (per_site.groupBy("cell").agg(F.count(F.lit(1)).alias("__sites"))
              .where(F.col("__sites") >= 2))
    return per_site.join(shared.select("cell"), "cell", "left_semi")


COLOCATED_SITES_SQL = f"""
WITH s AS (
  SELECT cell, state_code || '-' || county_code || '-' || site_num AS site, count(*) AS rows
  FROM ({TYPED_READINGS_WITH_RAW_SQL}) t WHERE cell IS NOT NULL GROUP BY ALL)
SELECT * FROM s WHERE cell IN (SELECT cell FROM s GROUP BY cell HAVING count(*) >= 2)
"""


def sensor_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's hours in which a cell reported a valid reading of a toxin."""
    raw = raw_readings(spark, tables_dir, ["latitude", "longitude", "date_local", "time_local",
                                           "parameter_name", "units_of_measure",
                                           "sample_measurement"])
    return aggregates.sensor_completeness(raw).select(
        "cell", "toxin", "unit", "year", "month", "hours", "completeness")


SENSOR_COMPLETENESS_SQL = f"""
SELECT cell, toxin, unit, year, month, count(DISTINCT (pdate, hour)) AS hours,
       count(DISTINCT (pdate, hour)) / (24.0 * day(last_day(make_date(year, month, 1)))) AS completeness
FROM ({TYPED_READINGS_WITH_RAW_SQL}) t
WHERE cell IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND hour IS NOT NULL
  AND toxin IS NOT NULL AND unit IS NOT NULL AND reading IS NOT NULL
GROUP BY cell, toxin, unit, year, month
"""


def toxin_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (parameter code, toxin, unit) with volumes, sites and first and last dates."""
    t = typed(spark, tables_dir, keep=("parameter_code", "state_code", "county_code",
                                       "site_num", "date_local"))
    day = local_date("date_local")
    return t.groupBy("parameter_code", "toxin", "unit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("reading").alias("readings"),
        F.countDistinct("state_code", "county_code", "site_num").alias("sites"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


TOXIN_CATALOG_SQL = f"""
SELECT parameter_code, toxin, unit, count(*) AS rows, count(reading) AS readings,
       count(DISTINCT (state_code, county_code, site_num)) AS sites,
       min(pdate) AS first_date, max(pdate) AS last_date
FROM ({TYPED_READINGS_WITH_RAW_SQL}) t
GROUP BY parameter_code, toxin, unit
"""


def site_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monitor site with its positions, cells, parameters, rows and active period."""
    t = typed(spark, tables_dir, keep=("state_code", "county_code", "site_num", "state_name",
                                       "parameter_code", "latitude", "longitude", "date_local"))
    day = local_date("date_local")
    # A few rows per site are left before the distinct counts multiply them.
    kinds = t.groupBy(site_id().alias("site"), "state_name", finite_or_null("latitude").alias("lat"),
                      finite_or_null("longitude").alias("lon"), "cell", "parameter_code").agg(
        F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    return kinds.groupBy("site").agg(
        F.min("state_name").alias("state_name"),
        F.countDistinct("lat", "lon").alias("positions"),
        F.countDistinct("cell").alias("cells"),
        F.countDistinct("parameter_code").alias("parameters"),
        F.sum("rows").alias("rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


SITE_CATALOG_SQL = f"""
SELECT state_code || '-' || county_code || '-' || site_num AS site,
       min(state_name) AS state_name,
       count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                            AND NOT isnan(latitude) AND NOT isnan(longitude)
                           THEN (latitude, longitude) END) AS positions,
       count(DISTINCT cell) AS cells, count(DISTINCT parameter_code) AS parameters,
       count(*) AS rows, min(pdate) AS first_date, max(pdate) AS last_date
FROM ({TYPED_READINGS_WITH_RAW_SQL}) t
GROUP BY 1
"""


def national_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reading per month, day flag, toxin and unit across all sensors."""
    return aggregates.national_monthly_means(typed(spark, tables_dir))


NATIONAL_MONTHLY_MEANS_SQL = f"""
SELECT year, month, dayornight_hour AS dayornight, toxin, unit,
       avg(CAST(reading AS DOUBLE)) AS mean, count(*) AS readings, count(DISTINCT cell) AS cells
FROM ({TYPED_READINGS_WITH_RAW_SQL}) t
WHERE reading IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
"""


def latest_reading_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest revision of each reading per site, parameter, instrument and local hour."""
    return readings.latest_revisions(raw_readings(spark, tables_dir, readings.REVISION_COLUMNS))


LATEST_READING_REVISIONS_SQL = f"""
SELECT {', '.join(readings.REVISION_COLUMNS)}
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY {', '.join(readings.REVISION_KEY)}
      ORDER BY date_of_last_change DESC NULLS LAST,
               CASE WHEN isnan(sample_measurement) THEN NULL ELSE sample_measurement END
                 DESC NULLS LAST,
               units_of_measure ASC NULLS LAST) AS rn
  FROM hourly_readings
  WHERE date_local IS NOT NULL AND time_local IS NOT NULL) r
WHERE rn = 1
"""


def ingested_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with ``site`` and ``source_file``, one row per raw row."""
    raw = raw_readings(spark, tables_dir, CORE_READING_COLUMNS)
    return readings.typed_with_source(raw)


INGEST_READING_SHARDS_SQL = f"""
SELECT state_code || '-' || county_code || '-' || site_num AS site, cell, lat, lon, year, month,
       hour, dayornight_hour AS dayornight, toxin, unit, reading, source_file
FROM ({TYPED_READINGS_WITH_RAW_SQL}) t
"""


def daily_site_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, coverage, mean and maximum of each site, parameter and instrument per local day."""
    return readings.daily_summaries(latest_reading_revisions(spark, tables_dir))


DAILY_SITE_SUMMARIES_SQL = f"""
WITH r AS (
  SELECT *, CAST(split_part(time_local, ':', 1) AS INTEGER) AS hour
  FROM ({LATEST_READING_REVISIONS_SQL}) l
  WHERE regexp_full_match(time_local, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
    AND regexp_full_match(date_local, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_cast(date_local AS DATE) IS NOT NULL
    AND sample_measurement IS NOT NULL AND NOT isnan(sample_measurement))
SELECT state_code, county_code, site_num, parameter_code, poc, date_local, units_of_measure,
       count(*) AS observation_count, 100.0 * count(DISTINCT hour) / 24 AS observation_percent,
       avg(sample_measurement) AS arithmetic_mean, max(sample_measurement) AS first_max_value,
       arg_min(hour, (-sample_measurement, hour)) AS first_max_hour
FROM r GROUP BY ALL
"""
