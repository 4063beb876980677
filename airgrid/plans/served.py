"""Jobs over the served monthly exposure table and the report requests.

The served table (``exposure_monthly``) is what the lookup front end reads.
These jobs clean and check it, store it for fast lookup by ZIP, and answer
ZIP histories and home/work report requests, one ZIP or a whole table of
requests at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.operators import reports, served
from airgrid.plans import exposure
from airgrid.session import fresh_dir
from airgrid.sources.sinks import write_for_lookup, write_parquet
from airgrid.sources.tables import REQUESTS, SERVED, read_table

# Defaults of the single-ZIP lookups.
DEFAULT_ZIP = "z77536"
DEFAULT_START = 201501
DEFAULT_END = 201712
PREVIEW_ZIP = "z19104"
PREVIEW_FIRST_YEAR = 2000
# Defaults of the monthly ranking.
TOP_TOXIN = "Ozone"
TOP_UNIT = "Parts per million"
TOP_YEAR, TOP_MONTH, TOP_K = 2017, 7, 20


def served_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SERVED).select(*served.SERVED_COLUMNS)


def request_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUESTS)


def distinct_exposure_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served rows loaded more than once, kept once, ignoring the load serial."""
    return served.distinct_rows(served_table(spark, tables_dir))


_VALUES = "zip, year, month, dayornight, toxin, average, unit, counts, distance"

DISTINCT_EXPOSURE_ROWS_SQL = f"SELECT DISTINCT {_VALUES} FROM exposure_monthly"


def all_day_exposure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-day monthly means for every ZIP, day and night rows recombined by count weight."""
    return served.all_day(served_table(spark, tables_dir))


ALL_DAY_EXPOSURE_TABLE_SQL = """
SELECT zip, year, month, toxin, unit, distance,
       CASE WHEN sum(counts) = 0 THEN NULL ELSE sum(average * counts) / sum(counts) END AS average,
       CAST(sum(counts) AS BIGINT) AS counts
FROM exposure_monthly
WHERE year IS NOT NULL AND month IS NOT NULL AND toxin IS NOT NULL AND unit IS NOT NULL
  AND distance IS NOT NULL
GROUP BY zip, year, month, toxin, unit, distance
"""


def served_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ZIP health checks: repeated loads, unknown day flags, mixed tiers and coverage."""
    return served.table_checks(served_table(spark, tables_dir))


SERVED_TABLE_CHECKS_SQL = f"""
WITH c AS (SELECT {_VALUES}, count(*) AS n FROM exposure_monthly GROUP BY ALL)
SELECT zip, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows,
       CAST(sum(CASE WHEN dayornight IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_flag_rows,
       count(DISTINCT distance) AS tiers,
       count(DISTINCT CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN (year, month) END) AS months,
       count(DISTINCT toxin) AS toxins
FROM c GROUP BY zip
"""


def latest_run_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served table cleaned to each ZIP's latest tier, repeated loads kept once."""
    return served.latest_run(served_table(spark, tables_dir))


def served_table_latest_run(spark: SparkSession, tables_dir: str,
                            output: str | None = None) -> DataFrame:
    """Replace the stored served table with its cleaned rows in one write, and read it back.

    ``output`` defaults to a folder of this job below the shared checkpoint folder.
    """
    path = output or fresh_dir(spark, "served_latest_run")
    write_parquet(latest_run_rows(spark, tables_dir), path)
    return spark.read.parquet(path)


SERVED_TABLE_LATEST_RUN_SQL = f"""
WITH t AS (SELECT zip, arg_max(distance, aqsid) AS tier FROM exposure_monthly GROUP BY zip)
SELECT min(e.aqsid) AS aqsid, e.zip, e.year, e.month, e.dayornight, e.toxin, e.average, e.unit,
       e.counts, e.distance
FROM exposure_monthly e JOIN t ON e.zip = t.zip AND e.distance = t.tier
GROUP BY e.zip, e.year, e.month, e.dayornight, e.toxin, e.average, e.unit, e.counts, e.distance
"""


def served_vs_built_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-by-key comparison of the cleaned served table with a fresh build from raw readings."""
    return served.served_vs_built(latest_run_rows(spark, tables_dir),
                                  exposure.build_exposure_table(spark, tables_dir))


def store_exposure_for_lookup(spark: SparkSession, tables_dir: str,
                              output: str | None = None) -> DataFrame:
    """Store the served table laid out by ZIP, then month, and read the stored table back.

    A filter on ``zip`` skips the files and row groups of other ZIPs.  A rerun
    replaces the stored table.
    """
    path = output or fresh_dir(spark, "exposure_lookup")
    write_for_lookup(served_table(spark, tables_dir), path)
    return spark.read.parquet(path)


STORE_EXPOSURE_FOR_LOOKUP_SQL = "SELECT * FROM exposure_monthly"


# The lookup the front end runs when no query text is given.
DEFAULT_LOOKUP_SQL = ("SELECT zip, 100 * year + month AS year_month, toxin FROM exposure_monthly "
                      "WHERE zip = :zip AND year >= :first_year")
DEFAULT_LOOKUP_ARGS = {"zip": PREVIEW_ZIP, "first_year": PREVIEW_FIRST_YEAR}


def served_table_sql_lookup(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_LOOKUP_SQL,
                            args: dict | None = None) -> DataFrame:
    """Run caller SQL with bound parameters against the served table, visible as ``exposure_monthly``.

    Values are bound as parameters, never pasted into the text.
    """
    served_table(spark, tables_dir).createOrReplaceTempView("exposure_monthly")
    return spark.sql(sql, args=DEFAULT_LOOKUP_ARGS if args is None else args)


def zip_day_or_night_history(spark: SparkSession, tables_dir: str, zip_code: str = DEFAULT_ZIP,
                             day: bool = True, start: int = DEFAULT_START,
                             end: int = DEFAULT_END) -> DataFrame:
    """Day-only (or night-only) monthly history of one ZIP over a month range, newest first."""
    return reports.day_or_night_history(served_table(spark, tables_dir), zip_code, day, start, end)


def day_or_night_history_sql(zip_code: str = DEFAULT_ZIP, day: bool = True,
                             start: int = DEFAULT_START, end: int = DEFAULT_END) -> str:
    return f"""
SELECT DISTINCT year, month, dayornight, toxin, average, unit, counts, distance
FROM exposure_monthly
WHERE zip = '{zip_code}' AND dayornight = {str(day).upper()}
  AND 100 * year + month BETWEEN {start} AND {end}
"""


ZIP_DAY_OR_NIGHT_HISTORY_SQL = day_or_night_history_sql()


def zip_all_day_history(spark: SparkSession, tables_dir: str, zip_code: str = DEFAULT_ZIP,
                        start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """All-day monthly history of one ZIP over a month range, day and night recombined."""
    return reports.all_day_history(served_table(spark, tables_dir), zip_code, start, end)


def all_day_history_sql(zip_code: str = DEFAULT_ZIP, start: int = DEFAULT_START,
                        end: int = DEFAULT_END) -> str:
    return f"""
SELECT year, month, toxin,
       CASE WHEN sum(counts) = 0 THEN NULL ELSE sum(average * counts) / sum(counts) END AS average,
       unit, distance
FROM exposure_monthly
WHERE zip = '{zip_code}' AND 100 * year + month BETWEEN {start} AND {end}
  AND year IS NOT NULL AND month IS NOT NULL AND toxin IS NOT NULL AND unit IS NOT NULL
  AND distance IS NOT NULL
GROUP BY year, month, toxin, unit, distance
"""


ZIP_ALL_DAY_HISTORY_SQL = all_day_history_sql()


def home_work_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's home-at-night and work-by-day (or home all-day) report rows."""
    return reports.home_work_reports(request_table(spark, tables_dir),
                                     served_table(spark, tables_dir))


HOME_WORK_REPORTS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, home_zip, work_zip, 100 * start_year + start_month AS lo,
                  100 * end_year + end_month AS hi FROM exposure_requests),
legs AS (
  SELECT request_id, 'home_night' AS leg, 'z' || home_zip AS zip, FALSE AS flag, lo, hi FROM r
  WHERE coalesce(work_zip, '') <> ''
  UNION ALL
  SELECT request_id, 'work_day', 'z' || work_zip, TRUE, lo, hi FROM r
  WHERE coalesce(work_zip, '') <> ''
  UNION ALL
  SELECT request_id, 'home_all', 'z' || home_zip, NULL, lo, hi FROM r
  WHERE coalesce(work_zip, '') = ''),
dn AS (SELECT DISTINCT {_VALUES} FROM exposure_monthly),
ad AS ({ALL_DAY_EXPOSURE_TABLE_SQL})
SELECT l.request_id, l.leg, d.year, d.month, d.toxin, round_even(d.average * 1000, 0) / 1000 AS average,
       d.unit AS measure, d.distance
FROM legs l JOIN dn d ON d.zip = l.zip AND d.dayornight = l.flag
WHERE l.leg <> 'home_all' AND 100 * d.year + d.month BETWEEN l.lo AND l.hi
UNION ALL
SELECT l.request_id, l.leg, a.year, a.month, a.toxin, round_even(a.average * 1000, 0) / 1000,
       a.unit, a.distance
FROM legs l JOIN ad a ON a.zip = l.zip
WHERE l.leg = 'home_all' AND 100 * a.year + a.month BETWEEN l.lo AND l.hi
"""


def request_period_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request leg, toxin, unit and tier: one count-weighted mean over the whole period."""
    return reports.request_period_means(request_table(spark, tables_dir),
                                        served_table(spark, tables_dir))


def unserved_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose report is empty, each with the first reason that explains it."""
    return reports.unserved_requests(request_table(spark, tables_dir),
                                     served_table(spark, tables_dir))


def request_demand_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests per ZIP and role, and whether the served table holds that ZIP."""
    return reports.request_demand(request_table(spark, tables_dir),
                                  served_table(spark, tables_dir))


REQUEST_DEMAND_BY_ZIP_SQL = """
WITH z AS (SELECT 'z' || home_zip AS zip, 'home' AS role, request_id FROM exposure_requests
           UNION ALL
           SELECT 'z' || work_zip, 'work', request_id FROM exposure_requests
           WHERE work_zip IS NOT NULL AND work_zip <> '')
SELECT zip, role, count(DISTINCT request_id) AS requests,
       zip IN (SELECT zip FROM exposure_monthly) AS served
FROM z GROUP BY zip, role
"""


def top_zips_by_toxin_month(spark: SparkSession, tables_dir: str, toxin: str = TOP_TOXIN,
                            unit: str = TOP_UNIT, year: int = TOP_YEAR, month: int = TOP_MONTH,
                            k: int = TOP_K) -> DataFrame:
    """The ``k`` ZIPs with the highest all-day mean of one toxin in one month, ranked."""
    return reports.top_zips(served_table(spark, tables_dir), toxin, unit, year, month, k)


TOP_ZIPS_BY_TOXIN_MONTH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY average DESC, zip, distance) AS INTEGER) AS rank,
       zip, distance, average, counts
FROM ({ALL_DAY_EXPOSURE_TABLE_SQL}) a
WHERE toxin = '{TOP_TOXIN}' AND unit = '{TOP_UNIT}' AND year = {TOP_YEAR} AND month = {TOP_MONTH}
  AND average IS NOT NULL
ORDER BY average DESC, zip, distance
LIMIT {TOP_K}
"""


def zip_preview_rows(spark: SparkSession, tables_dir: str, zip_code: str = PREVIEW_ZIP,
                     first_year: int = PREVIEW_FIRST_YEAR) -> DataFrame:
    """Up to 30 served rows of one ZIP from a given year on: ZIP, month key, toxin."""
    return reports.preview_rows(served_table(spark, tables_dir), zip_code, first_year)


ZIP_PREVIEW_ROWS_SQL = f"""
SELECT zip, 100 * year + month AS year_month, toxin FROM exposure_monthly
WHERE zip = '{PREVIEW_ZIP}' AND year >= {PREVIEW_FIRST_YEAR}
ORDER BY year_month DESC, toxin ASC NULLS LAST
LIMIT 30
"""

_REQUEST_LEGS_SQL = """
r AS (SELECT DISTINCT request_id, home_zip, work_zip, 100 * start_year + start_month AS lo,
             100 * end_year + end_month AS hi FROM exposure_requests),
legs AS (
  SELECT request_id, 'home_night' AS leg, 'z' || home_zip AS zip, FALSE AS flag, lo, hi FROM r
  WHERE coalesce(work_zip, '') <> ''
  UNION ALL
  SELECT request_id, 'work_day', 'z' || work_zip, TRUE, lo, hi FROM r
  WHERE coalesce(work_zip, '') <> ''
  UNION ALL
  SELECT request_id, 'home_all', 'z' || home_zip, NULL, lo, hi FROM r
  WHERE coalesce(work_zip, '') = '')
"""

REQUEST_PERIOD_MEANS_SQL = f"""
WITH {_REQUEST_LEGS_SQL},
dn AS (SELECT DISTINCT {_VALUES} FROM exposure_monthly),
rows AS (
  SELECT l.request_id, l.leg, d.toxin, d.unit, d.distance, d.year, d.month, d.average, d.counts
  FROM legs l JOIN dn d ON d.zip = l.zip AND d.dayornight = l.flag
  WHERE l.leg <> 'home_all' AND 100 * d.year + d.month BETWEEN l.lo AND l.hi
  UNION ALL
  SELECT l.request_id, l.leg, e.toxin, e.unit, e.distance, e.year, e.month, e.average, e.counts
  FROM legs l JOIN exposure_monthly e ON e.zip = l.zip
  WHERE l.leg = 'home_all' AND 100 * e.year + e.month BETWEEN l.lo AND l.hi
    AND e.year IS NOT NULL AND e.month IS NOT NULL AND e.toxin IS NOT NULL
    AND e.unit IS NOT NULL AND e.distance IS NOT NULL)
SELECT request_id, leg, toxin, unit, distance,
       CASE WHEN sum(counts) = 0 THEN NULL ELSE sum(average * counts) / sum(counts) END AS average,
       CAST(sum(counts) AS BIGINT) AS counts, count(DISTINCT (year, month)) AS months
FROM rows GROUP BY request_id, leg, toxin, unit, distance
"""

UNSERVED_REQUESTS_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM exposure_requests),
answered AS (SELECT DISTINCT request_id FROM ({HOME_WORK_REPORTS_SQL}) h),
z AS (SELECT DISTINCT zip FROM exposure_monthly)
SELECT request_id,
       CASE WHEN 100 * start_year + start_month > 100 * end_year + end_month
                 OR start_month NOT BETWEEN 1 AND 12 OR end_month NOT BETWEEN 1 AND 12 THEN 'bad_range'
            WHEN 'z' || home_zip NOT IN (SELECT zip FROM z) THEN 'home_not_served'
            WHEN coalesce(work_zip, '') <> '' AND 'z' || work_zip NOT IN (SELECT zip FROM z)
                 THEN 'work_not_served'
            ELSE 'no_rows_in_range' END AS reason
FROM q WHERE request_id NOT IN (SELECT request_id FROM answered)
"""


def monthly_exposure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of the all-day mean between consecutive months with data, per ZIP, toxin, unit and tier."""
    return served.monthly_trend(served_table(spark, tables_dir))


MONTHLY_EXPOSURE_TREND_SQL = f"""
WITH t AS (
  SELECT zip, toxin, unit, distance, year, month, average,
         lag(year) OVER w AS previous_year, lag(month) OVER w AS previous_month,
         lag(average) OVER w AS previous_average
  FROM ({ALL_DAY_EXPOSURE_TABLE_SQL}) a
  WHERE average IS NOT NULL AND NOT isnan(average)
  WINDOW w AS (PARTITION BY zip, toxin, unit, distance ORDER BY year, month))
SELECT *, average - previous_average AS change FROM t WHERE previous_year IS NOT NULL
"""


def exposure_tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIPs that a rebuild from raw readings would serve from another tier than the served table."""
    return served.tier_changes(served.latest_tiers(served_table(spark, tables_dir)),
                               exposure.zip_match_tiers(spark, tables_dir))


EXPOSURE_TIER_CHANGES_SQL = f"""
WITH o AS (SELECT zip, arg_max(distance, aqsid) AS old_distance FROM exposure_monthly GROUP BY zip),
n AS (SELECT zip, distance AS new_distance FROM ({exposure.ZIP_MATCH_TIERS_SQL}) m)
SELECT coalesce(o.zip, n.zip) AS zip, old_distance, new_distance
FROM o FULL JOIN n ON o.zip = n.zip
WHERE old_distance IS DISTINCT FROM new_distance
"""


def commute_air_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daytime air at work and at home for every request with a work ZIP, month by month."""
    asked = reports.commutes(request_table(spark, tables_dir))
    return reports.compare_commutes(asked, exposure.build_exposure_for_zips(
        spark, tables_dir, reports.commute_zips(asked)))


COMMUTE_AIR_COMPARISON_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, 'z' || home_zip AS home, 'z' || work_zip AS work,
                  100 * start_year + start_month AS lo, 100 * end_year + end_month AS hi
           FROM exposure_requests WHERE coalesce(work_zip, '') <> ''),
d AS (SELECT * FROM ({exposure.BUILD_EXPOSURE_TABLE_SQL}) b WHERE dayornight)
SELECT r.request_id, h.year, h.month, h.toxin, h.unit, h.average AS home_average,
       w.average AS work_average, h.distance AS home_distance, w.distance AS work_distance
FROM r JOIN d h ON h.zip = r.home AND 100 * h.year + h.month BETWEEN r.lo AND r.hi
JOIN d w ON w.zip = r.work AND w.year = h.year AND w.month = h.month
  AND w.toxin IS NOT DISTINCT FROM h.toxin AND w.unit IS NOT DISTINCT FROM h.unit
"""
