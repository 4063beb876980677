"""Grid-based spatial operators against brute force over all pairs.

The inputs are small hand-built point sets with awkward rows: points exactly
on box edges, repeated points, NaN and null coordinates, points near the
antimeridian and the poles, and centroids with no point nearby.
"""

from __future__ import annotations

import math
import random

import pytest

from airgrid.functions.geo import EARTH_RADIUS_KM
from airgrid.operators import spatial

CENTROIDS = [
    ("z00001", 40.0, -75.0),
    ("z00002", 40.0, -75.0),          # same position as another ZIP
    ("z00003", 40.0015, -75.0),       # a point lies exactly on its level-0 box edge
    ("z00004", 10.0, 10.0),           # far from every point
    ("z00005", 89.9, 179.99),         # near the pole and the antimeridian
    ("z00006", -33.5, 151.2),
    ("z00007", float("nan"), 3.0),    # not a position
    ("z00008", None, 3.0),
]
POINTS = [
    (40.0005, -75.0005),
    (40.0025, -75.0),                 # on the edge of z00003's smallest box
    (40.003, -74.999),
    (40.003, -74.999),                # repeated point
    (39.9, -75.2),
    (89.95, -179.99),                 # across the antimeridian from z00005
    (-33.9, 151.1),
    (float("nan"), 1.0),
    (None, 2.0),
]


def _finite(*vals):
    return all(v is not None and not math.isnan(v) for v in vals)


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def _position(cents, z):
    for name, x, y in cents:
        if name == z:
            return x, y
    raise KeyError(z)


def _random_points(n, seed):
    rnd = random.Random(seed)
    return [(round(rnd.uniform(39.5, 40.5), 4), round(rnd.uniform(-75.5, -74.5), 4))
            for _ in range(n)]


@pytest.fixture(scope="module")
def frames(spark):
    pts = POINTS + _random_points(60, 7)
    cents = CENTROIDS + [(f"r{i:05d}", a, b) for i, (a, b) in enumerate(_random_points(40, 11))]
    c = spark.createDataFrame(cents, "zip string, latitude double, longitude double")
    p = spark.createDataFrame(pts, "sensor_lat double, sensor_lon double")
    return cents, pts, c, p


def test_points_in_boxes_matches_brute_force(frames):
    cents, pts, c, p = frames
    h = 0.016
    got = sorted((r.zip, r.sensor_lat, r.sensor_lon) for r in
                 spatial.points_in_boxes(c, p, h).select("zip", "sensor_lat", "sensor_lon").collect())
    want = sorted((z, a, b) for z, x, y in cents for a, b in pts
                  if _finite(x, y, a, b) and x - h < a < x + h and y - h < b < y + h)
    assert got == want


def test_nearest_points_matches_brute_force(frames):
    cents, pts, c, p = frames
    got = {r.zip: (r.sensor_lat, r.sensor_lon, r.distance_km)
           for r in spatial.nearest_points(c, p).collect()}
    finite_pts = sorted({(a, b) for a, b in pts if _finite(a, b)})
    want = {}
    for z, x, y in cents:
        if not _finite(x, y):
            continue
        d, a, b = min((_haversine(x, y, a, b), a, b) for a, b in finite_pts)
        want[z] = (a, b, d)
    assert set(got) == set(want)
    for z, (a, b, d) in want.items():
        ga, gb, gd = got[z]
        assert math.isclose(gd, d, rel_tol=1e-9, abs_tol=1e-9), z
        # Ties in distance may pick either point; the distance is what must agree.
        x, y = _position(cents, z)
        assert math.isclose(_haversine(x, y, ga, gb), d, rel_tol=1e-9, abs_tol=1e-9), z


def test_approximate_search_keeps_its_error_bound_and_compares_fewer_points(frames):
    _, _, c, p = frames
    exact = {r[0]: r["distance_km"] for r in spatial.nearest_points(c, p).collect()}
    near = {r[0]: r["distance_km"] for r in spatial.nearest_points(c, p, relative_error=0.3, error_km=5.0).collect()}
    assert near.keys() == exact.keys()
    assert all(exact[z] <= near[z] <= exact[z] * 1.3 + 5.0 for z in exact)


def test_approximate_search_compares_fewer_points(spark):
    # All points lie about ten degrees from the centroid, so nearly every box may hold the nearest.
    arc = [(10.0 * math.cos(t / 300) * (1 + t * 1e-7), 10.0 * math.sin(t / 300)) for t in range(1800)]
    p = spark.createDataFrame(arc, "sensor_lat double, sensor_lon double")
    c = spark.createDataFrame([("middle", 0.0, 0.0)], "zip string, latitude double, longitude double")
    few = spatial.nearest_candidates(c, p, relative_error=0.05, error_km=0.1).count()
    assert 0 < few < spatial.nearest_candidates(c, p).count()


def test_remote_centroid_meets_few_points(spark):
    points = [(30 + i * 0.37 % 15, -120 + i * 0.61 % 40) for i in range(2000)]
    p = spark.createDataFrame(points, "sensor_lat double, sensor_lon double")
    c = spark.createDataFrame([("far", -35.0, 140.0)], "zip string, latitude double, longitude double")
    assert spatial.nearest_candidates(c, p).count() < len(points) / 10
    found = spatial.nearest_points(c, p).first()
    assert found["distance_km"] == pytest.approx(min(_haversine(-35.0, 140.0, a, b) for a, b in points))


def test_points_within_km_matches_brute_force(frames):
    cents, pts, c, p = frames
    radius = 25.0
    got = sorted((r.zip, r.sensor_lat, r.sensor_lon) for r in
                 spatial.points_within_km(c, p, radius).collect())
    distinct_pts = sorted({(a, b) for a, b in pts if _finite(a, b)})
    want = sorted((z, a, b) for z, x, y in cents if _finite(x, y) for a, b in distinct_pts
                  if _haversine(x, y, a, b) <= radius)
    assert got == want


def _brute_anchor(x, y, pts, levels=20):
    for k in range(levels):
        h = 0.001 * 2 ** k
        inside = [(a, b) for a, b in pts if x - h < a < x + h and y - h < b < y + h]
        if inside:
            return max(inside)
    return None


def test_expanding_box_anchors_match_brute_force(spark, frames):
    cents, pts, _, _ = frames
    c = spark.createDataFrame([(z, x, y) for z, x, y in cents],
                              "zip string, latitude double, longitude double")
    p = spark.createDataFrame(pts, "latitude double, longitude double")
    got = {(r.lat, r.lon): (r.anchor_lat, r.anchor_long)
           for r in spatial.expanding_box_anchors(c, p).collect()}
    finite_pts = [(a, b) for a, b in pts if _finite(a, b)]
    want = {}
    for _, x, y in cents:
        if _finite(x, y):
            a = _brute_anchor(x, y, finite_pts)
            if a is not None:
                want[(x, y)] = a
    assert got == want


def _chord(a, b, c, d):
    def unit(p, l):
        p, l = math.radians(p), math.radians(l)
        return math.cos(p) * math.cos(l), math.cos(p) * math.sin(l), math.sin(p)
    u, v = unit(a, b), unit(c, d)
    return math.sqrt(sum((x - y) ** 2 for x, y in zip(u, v)))


def test_farthest_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    # A group with many positions in two tight clusters far apart.
    rows += [("many", 40 + rnd.uniform(0, 1e-3), -75 + rnd.uniform(0, 1e-3)) for _ in range(120)]
    rows += [("many", 34 + rnd.uniform(0, 1e-3), -118 + rnd.uniform(0, 1e-3)) for _ in range(120)]
    # Positions on a small circle: every one is on the hull.
    rows += [("ring", 10 + 0.01 * math.sin(t / 30 * 2 * math.pi),
              20 + 0.01 * math.cos(t / 30 * 2 * math.pi)) for t in range(30)]
    rows += [("two", 0.0, 0.0), ("two", 0.0, 179.5)]
    rows += [("near", 1.0, 1.0), ("near", 1.0 + 1e-9, 1.0), ("near", 1.0, 1.0)]
    rows += [("pole", 90.0, 0.0), ("pole", 90.0, 45.0)]       # same point, different longitude
    rows += [("one", 5.0, 5.0), ("one", 5.0, 5.0)]             # one distinct position
    rows += [("bad", float("nan"), 1.0), ("bad", 2.0, 2.0), ("bad", 3.0, 3.0)]
    df = spark.createDataFrame(rows, "zip string, latitude double, longitude double")
    got = {r.zip: _chord(r.a_lat, r.a_lon, r.b_lat, r.b_lon)
           for r in spatial.farthest_pairs(df).collect()}
    groups = {}
    for z, a, b in rows:
        if _finite(a, b):
            groups.setdefault(z, set()).add((a, b))
    want = {}
    for z, ps in groups.items():
        ps = sorted(ps)
        if len(ps) >= 2:
            want[z] = max(_chord(*p, *q) for i, p in enumerate(ps) for q in ps[i + 1:])
    assert set(got) == set(want)
    for z in want:
        assert math.isclose(got[z], want[z], rel_tol=1e-9, abs_tol=1e-12), (z, got[z], want[z])
