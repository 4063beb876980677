"""DuckDB SQL building blocks for the reference queries that test the Spark jobs.

The reference queries restate each job's result in plain SQL over the raw
tables, registered as views under their table names.  They are deliberately
naive (brute-force prefix comparisons, cross joins) so they share no
algorithm with the Spark plans they check.
"""

from __future__ import annotations

GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash_sql(lat: str, lon: str) -> str:
    """DuckDB expression for the 8-character geohash of two DOUBLE expressions."""
    x = f"LEAST(GREATEST(CAST(floor(({lon} + 180.0) / 360.0 * 1048576) AS BIGINT), 0), 1048575)"
    y = f"LEAST(GREATEST(CAST(floor(({lat} + 90.0) / 180.0 * 1048576) AS BIGINT), 0), 1048575)"
    chars = []
    for i in range(8):
        terms = []
        for j in range(5):
            b = 5 * i + j
            src = x if b % 2 == 0 else y
            terms.append(f"(((({src}) >> {19 - b // 2}) & 1) << {4 - j})")
        digit = " | ".join(terms)
        chars.append(f"substr('{GEOHASH_DIGITS}', CAST(({digit}) AS INTEGER) + 1, 1)")
    body = " || ".join(chars)
    return f"CASE WHEN {lat} IS NULL OR {lon} IS NULL THEN NULL ELSE {body} END"


def f32_in_range(col: str, bound: float) -> str:
    f = f"CAST({col} AS FLOAT)"
    return (f"CASE WHEN {col} IS NULL OR isnan({f}) OR {f} < -{bound} OR {f} > {bound} "
            f"THEN NULL ELSE {f} END")


# Typed readings: one row per raw row, plus the raw columns the other queries need.
TYPED_READINGS_WITH_RAW_SQL = f"""
SELECT r.*,
       {geohash_sql('CAST(lat AS DOUBLE)', 'CAST(lon AS DOUBLE)')} AS cell,
       dayornight_hour
FROM (
  SELECT *,
         CASE WHEN hour IS NULL THEN NULL ELSE hour >= 7 AND hour < 19 END AS dayornight_hour
  FROM (
    SELECT *,
           {f32_in_range('latitude', 90.0)} AS lat,
           {f32_in_range('longitude', 180.0)} AS lon,
           CAST(year(pdate) AS INTEGER) AS year,
           CAST(month(pdate) AS INTEGER) AS month,
           CASE WHEN regexp_full_match(time_local, '[0-9]{{1,2}}:[0-5][0-9]')
                 AND CAST(regexp_extract(time_local, '^([0-9]{{1,2}}):', 1) AS INTEGER) <= 23
                THEN CAST(regexp_extract(time_local, '^([0-9]{{1,2}}):', 1) AS INTEGER) END AS hour,
           parameter_name AS toxin,
           units_of_measure AS unit,
           CASE WHEN sample_measurement IS NULL OR isnan(CAST(sample_measurement AS FLOAT))
                THEN NULL ELSE CAST(sample_measurement AS FLOAT) END AS reading
    FROM (
      SELECT *,
             CASE WHEN regexp_full_match(date_local, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN try_cast(date_local AS DATE) END AS pdate
      FROM hourly_readings
    ) a
  ) b
) r
"""

# Sensor-month sums over the typed readings.
SENSOR_MONTH_SUMS_SQL = f"""
SELECT cell, year, month, dayornight_hour AS dayornight, toxin, unit,
       sum(CAST(reading AS DOUBLE)) AS sum, count(reading) AS counts
FROM ({TYPED_READINGS_WITH_RAW_SQL}) t
GROUP BY ALL
"""

# The cleaned gazetteer, repeats kept.
CLEAN_GAZETTEER_SQL = r"""
SELECT 'z' || CASE WHEN length(v) = 4 THEN '0' || v WHEN length(v) = 3 THEN '00' || v ELSE v END AS zip,
       lat AS latitude, lon AS longitude
FROM (
  SELECT CASE WHEN ltrim(d, '0') = '' THEN '0' ELSE ltrim(d, '0') END AS v, lat, lon, d
  FROM (
    SELECT CASE WHEN regexp_full_match(trim(zip, ' '), '[0-9]+') THEN trim(zip, ' ') END AS d,
           CASE WHEN regexp_full_match(trim(string_split(geopoint, ',')[1], ' '),
                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND len(string_split(geopoint, ',')) >= 2
                THEN CAST(trim(string_split(geopoint, ',')[1], ' ') AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(trim(string_split(geopoint, ',')[2], ' '),
                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(string_split(geopoint, ',')[2], ' ') AS DOUBLE) END AS lon
    FROM zip_gazetteer
  ) g
  WHERE d IS NOT NULL
) h
WHERE NOT (length(v) = 3 AND substr(v, 1, 1) IN ('2', '5'))
  AND lat IS NOT NULL AND lon IS NOT NULL
"""

# Distinct centroids with their geohash cell.
ZIP_CELLS_SQL = f"""
SELECT zip, latitude, longitude,
       {geohash_sql('CAST(' + f32_in_range('latitude', 90.0) + ' AS DOUBLE)',
                    'CAST(' + f32_in_range('longitude', 180.0) + ' AS DOUBLE)')} AS zipgeohash
FROM (SELECT DISTINCT zip, latitude, longitude FROM ({CLEAN_GAZETTEER_SQL}) c) d
"""

# Each ZIP's tier by brute-force prefix comparison of every centroid with every occupied cell.
ZIP_TIERS_SQL = f"""
SELECT zip, max(p) AS precision
FROM (SELECT DISTINCT cell FROM ({SENSOR_MONTH_SUMS_SQL}) s
      WHERE sum IS NOT NULL AND cell IS NOT NULL) o,
     ({ZIP_CELLS_SQL}) z,
     (VALUES (6), (5), (4), (3)) t(p)
WHERE z.zipgeohash IS NOT NULL AND substr(o.cell, 1, p) = substr(z.zipgeohash, 1, p)
GROUP BY zip
"""

TIER_LABEL_SQL = ("CASE precision WHEN 6 THEN '610m' WHEN 5 THEN '2.4km' "
                  "WHEN 4 THEN '20km' WHEN 3 THEN '78km' END")

# The exposure table by brute force over (centroid, group) pairs at each ZIP's tier.
BUILD_EXPOSURE_SQL = f"""
SELECT z.zip, g.year, g.month, g.dayornight, g.toxin,
       sum(g.sum) / sum(g.counts) AS average, g.unit, CAST(sum(g.counts) AS BIGINT) AS counts,
       {TIER_LABEL_SQL} AS distance
FROM ({ZIP_CELLS_SQL}) z
JOIN ({ZIP_TIERS_SQL}) t ON z.zip = t.zip
JOIN (SELECT * FROM ({SENSOR_MONTH_SUMS_SQL}) s WHERE sum IS NOT NULL AND cell IS NOT NULL) g
  ON substr(g.cell, 1, t.precision) = substr(z.zipgeohash, 1, t.precision)
GROUP BY z.zip, g.year, g.month, g.dayornight, g.toxin, g.unit, t.precision
"""

# Distinct sensor points in 64 bits.
SENSOR_POINTS_SQL = """
SELECT DISTINCT latitude, longitude FROM hourly_readings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """DuckDB haversine distance in km on a sphere of radius 6371.0088 km."""
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
         f" + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2 * 6371.0088 * asin(sqrt(least(greatest({a}, 0.0), 1.0))))"
