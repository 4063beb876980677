"""Geohash cells against a plain bisection encoder, and the database split."""

from __future__ import annotations

import random
import struct

from pyspark.sql import functions as F

from airgrid.functions.geohash import GEOHASH_ALPHABET, geohash8, with_geohash
from airgrid.sources.sinks import split_for_database


def _float32(value):
    return struct.unpack("f", struct.pack("f", value))[0]


def _bisect_geohash(lat, lon, length=8):
    """Textbook geohash: halve each interval, upper half-open half is bit 1."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits = []
    for i in range(5 * length):
        if i % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            if lon >= mid:
                bits.append(1)
                lon_lo = mid
            else:
                bits.append(0)
                lon_hi = mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                bits.append(1)
                lat_lo = mid
            else:
                bits.append(0)
                lat_hi = mid
    out = []
    for i in range(0, len(bits), 5):
        v = 0
        for b in bits[i:i + 5]:
            v = 2 * v + b
        out.append(GEOHASH_ALPHABET[v])
    return "".join(out)


def test_geohash_matches_bisection(spark):
    rnd = random.Random(3)
    pts = [(rnd.uniform(-89.9, 89.9), rnd.uniform(-179.9, 179.9)) for _ in range(300)]
    pts += [(0.0, 0.0), (-90.0, -180.0), (45.0, 90.0), (-45.0, -90.0), (39.95, -75.16),
            (22.5, 11.25), (-0.000001, -0.000001)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r.g for r in df.select(geohash8(F.col("lat"), F.col("lon")).alias("g")).collect()]
    assert got == [_bisect_geohash(a, b) for a, b in pts]


def test_geohash_upper_limits_fall_in_last_cell(spark):
    df = spark.createDataFrame([(90.0, 180.0), (None, 1.0)], "lat double, lon double")
    got = [r.g for r in df.select(geohash8(F.col("lat"), F.col("lon")).alias("g")).collect()]
    assert got == ["zzzzzzzz", None]


def test_database_split_sets_aside_long_text_whole(spark):
    rows = [
        ("z19104", 2000, 1, True, "Ozone", 0.5, "ppm", 3, "610m"),
        ("z191040", 2000, 1, True, "Ozone", 0.5, "ppm", 3, "610m"),      # ZIP too long
        ("z19104", 2000, 2, False, "x" * 51, 1.5, "ppm", 2, "2.4km"),    # toxin too long
        ("z19104", 2000, 3, None, "Ozone", None, "u" * 50, 1, "20km"),   # unit at the limit
    ]
    df = spark.createDataFrame(
        rows, "zip string, year int, month int, dayornight boolean, toxin string, "
              "average double, unit string, counts long, distance string")
    accepted, rejected = split_for_database(df)
    assert sorted(r.month for r in accepted.collect()) == [1, 3]
    assert dict(accepted.dtypes)["counts"] == "int"
    back = sorted((r.zip, r.toxin) for r in rejected.collect())
    assert back == [("z19104", "x" * 51), ("z191040", "Ozone")]


def test_rows_with_a_cell_are_found_without_hashing(spark):
    """Filters, also those that Spark adds for a join, look at the coordinates alone."""
    points = spark.createDataFrame([(40.2, -71.4), (None, 1.0), (90.0, 180.0)], "lat float, lon float")
    cells = with_geohash(points, "lat", "lon")
    assert [r["cell"] for r in cells.collect()] == [_bisect_geohash(*map(_float32, (40.2, -71.4))), None, "z" * 8]
    joined = cells.where("cell is not null").join(cells.select("cell").distinct(), "cell", "left_semi")
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("floor" in line.lower() for line in filters)
