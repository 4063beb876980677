"""Spatial joins between ZIP centroids and sensor points, as grid equi-joins.

Spark has no spatial join, and a nested loop over all (centroid, point) pairs
does not scale, so every search here joins on grid cells first and applies
the exact test to the few candidates each cell join yields:

* ``points_in_boxes``: points strictly inside a square box around each centroid.
  A centroid lists the cells its box overlaps, computed from the box's own
  64-bit bounds, so no point inside the box can be missed.
* ``expanding_box_anchors``: the box doubles from a half-side of 0.001 degrees
  until it holds a point.  A semi-join on multi-level grid occupancy finds the
  first level whose cells hold any point; the first non-empty box is then at
  that level or the next one (or, for points exactly on a box edge, the one
  after), and only those levels' candidates are compared.
* ``nearest_points``: nearest by great-circle distance.  Points and centroids
  are placed on the unit sphere and bucketed by a multi-level 3-D grid; the
  finest level with an occupied neighbour cell bounds the nearest distance,
  and every point within that bound is a candidate two levels up.  There the
  bounding boxes of smaller cells are compared first, so that a centroid far
  from all points meets only those of the boxes that may hold the nearest.
* ``points_within_km``: all points within a fixed great-circle radius.
* ``farthest_pairs``: the two farthest-apart positions of each group, by a
  branch-and-bound over a 3-D grid that halves per level; cell pairs that
  cannot beat the best real pair found so far are dropped, so the work follows
  the surviving cells instead of all pairs of positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.geo import chord_for_km, grid_index, haversine_km, is_finite, km_for_chord, unit_vector
from airgrid.operators.partitioning import spread
from airgrid.session import cut_lineage

# Expanding-box search: half-side 0.001 * 2**k degrees for levels k = 0 .. 19.
BOX_BASE_HALF_SIDE = 0.001
BOX_LEVELS = 20

# Nearest search: 3-D cells of side 1e-5 * 2**k on the unit sphere, k = 0 .. 18
# (level 18 cells are wider than the sphere, so some level always has a point).
SPHERE_BASE_SIDE = 1e-5
SPHERE_LEVELS = 19
# Bounding boxes are compared before points, first those this many levels below the
# search cells, then those as many levels below the boxes that are left.
BOX_DEPTH = 4
# Far above the rounding of distances to boxes.
_GAP_SLACK_KM = 1e-3


def _finite_points(points: DataFrame, lat: str, lon: str) -> DataFrame:
    return points.where(is_finite(F.col(lat)) & is_finite(F.col(lon)))


def _box_cells(lat: Column, lon: Column, h: Column) -> Column:
    """Struct array of the grid cells (side ``h``) that the box of half-side ``h`` overlaps."""
    gx = F.sequence(grid_index(lat - h, h), grid_index(lat + h, h))
    gy = F.sequence(grid_index(lon - h, h), grid_index(lon + h, h))
    return F.flatten(F.transform(gx, lambda a: F.transform(gy, lambda b: F.struct(
        a.alias("gx"), b.alias("gy")))))


def _in_box(alat: Column, alon: Column, plat: Column, plon: Column, h: Column) -> Column:
    return ((alat - h < plat) & (plat < alat + h) & (alon - h < plon) & (plon < alon + h))


def points_in_boxes(centroids: DataFrame, points: DataFrame, half_side: float,
                    lat: str = "latitude", lon: str = "longitude",
                    plat: str = "sensor_lat", plon: str = "sensor_lon") -> DataFrame:
    """Every (centroid, point) pair with the point strictly inside the centroid's box.

    ``centroids`` carries ``lat`` and ``lon`` (and any other columns, kept);
    ``points`` carries ``plat`` and ``plon``.  Bounds are 64-bit and the
    longitude does not wrap.
    """
    h = F.lit(float(half_side))
    c = _finite_points(centroids, lat, lon)
    cells = c.withColumn("__cell", F.explode(_box_cells(F.col(lat), F.col(lon), h))).select(
        "*", F.col("__cell.gx").alias("__gx"), F.col("__cell.gy").alias("__gy")).drop("__cell")
    p = (_finite_points(points, plat, plon)
         .select(plat, plon, grid_index(F.col(plat), h).alias("__gx"),
                 grid_index(F.col(plon), h).alias("__gy")))
    pairs = cells.join(p, ["__gx", "__gy"]).drop("__gx", "__gy")
    return pairs.where(_in_box(F.col(lat), F.col(lon), F.col(plat), F.col(plon), h))


def _half_side(level: Column) -> Column:
    return F.lit(BOX_BASE_HALF_SIDE) * F.pow(F.lit(2.0), level.cast("double"))


def _centroid_box_cells(c: DataFrame, level: Column) -> DataFrame:
    h = _half_side(level)
    return (c.withColumn("__level", level)
             .withColumn("__cell", F.explode(_box_cells(F.col("lat"), F.col("lon"), h)))
             .select("lat", "lon", *[x for x in c.columns if x not in ("lat", "lon")],
                     F.col("__level").alias("level"),
                     F.col("__cell.gx").alias("gx"), F.col("__cell.gy").alias("gy")))


def _point_box_cells(p: DataFrame, levels: int) -> DataFrame:
    lv = p.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    h = _half_side(F.col("level"))
    return lv.select("plat", "plon", "level", grid_index(F.col("plat"), h).alias("gx"),
                     grid_index(F.col("plon"), h).alias("gy"))


def expanding_box_anchors(centroids: DataFrame, points: DataFrame,
                          lat: str = "latitude", lon: str = "longitude",
                          plat: str = "latitude", plon: str = "longitude",
                          levels: int = BOX_LEVELS) -> DataFrame:
    """Anchor each distinct centroid position to a point by an expanding box.

    For levels ``k = 0 .. levels-1`` the box has half-side ``0.001 * 2**k``
    degrees with strict bounds; the anchor is, among the points of the first
    non-empty box, the largest by (latitude, longitude).  Returns one row per
    distinct centroid position that has an anchor: ``lat, lon, anchor_lat,
    anchor_long``.
    """
    c = (_finite_points(centroids, lat, lon)
         .select(F.col(lat).alias("lat"), F.col(lon).alias("lon")).distinct())
    p = (_finite_points(points, plat, plon)
         .select(F.col(plat).alias("plat"), F.col(plon).alias("plon")).distinct())
    pcells = _point_box_cells(spread(p), levels)
    occupied = pcells.select("level", "gx", "gy").distinct()

    every_level = spread(c).withColumn("__lv", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    ccells = _centroid_box_cells(every_level, F.col("__lv")).drop("__lv")
    first = (ccells.join(occupied, ["level", "gx", "gy"], "left_semi")
             .groupBy("lat", "lon").agg(F.min("level").alias("k0")))

    def candidates(start: DataFrame, level: Column) -> DataFrame:
        cells = _centroid_box_cells(start, level)
        return cells.join(pcells, ["level", "gx", "gy"]).drop("gx", "gy")

    # Pass 1: candidates of the box at k0 + 1, which holds the box at k0.
    near = candidates(first, F.least(F.col("k0") + 1, F.lit(levels - 1)))
    k0, k1 = F.col("k0"), F.col("k0") + 1
    hit_level = (F.when(_in_box(F.col("lat"), F.col("lon"), F.col("plat"), F.col("plon"),
                                _half_side(k0)), k0)
                 .when((k1 <= levels - 1)
                       & _in_box(F.col("lat"), F.col("lon"), F.col("plat"), F.col("plon"),
                                 _half_side(k1)), k1))
    pass1 = (near.withColumn("hit", hit_level).where(F.col("hit").isNotNull())
             .groupBy("lat", "lon")
             .agg(F.max(F.struct((-F.col("hit")).alias("neg_level"), "plat", "plon")).alias("best"))
             .select("lat", "lon", F.col("best.plat").alias("anchor_lat"),
                     F.col("best.plon").alias("anchor_long")))

    # Pass 2: points exactly on the edge of the k0 + 1 box lie inside the k0 + 2 box.
    left = first.join(pass1.select("lat", "lon"), ["lat", "lon"], "left_anti").where(
        F.col("k0") + 2 <= levels - 1)
    far = candidates(left, F.col("k0") + 2)
    pass2 = (far.where(_in_box(F.col("lat"), F.col("lon"), F.col("plat"), F.col("plon"),
                               _half_side(F.col("k0") + 2)))
             .groupBy("lat", "lon")
             .agg(F.max(F.struct("plat", "plon")).alias("best"))
             .select("lat", "lon", F.col("best.plat").alias("anchor_lat"),
                     F.col("best.plon").alias("anchor_long")))
    return pass1.unionByName(pass2)


def _sphere_side(level: Column) -> Column:
    return F.lit(SPHERE_BASE_SIDE) * F.pow(F.lit(2.0), level.cast("double"))


def _with_unit(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})


def _cells3(prefix: str, side: Column) -> list[Column]:
    return [grid_index(F.col(f"{prefix}{a}"), side).alias(f"g{a}") for a in "xyz"]


def _offsets() -> Column:
    return F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"), F.lit(k).alias("dz"))
                     for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])


def _neighbours(df: DataFrame) -> DataFrame:
    """Each row repeated for the 27 cells around its ``gx, gy, gz`` cell."""
    return (df.withColumn("__o", F.explode(_offsets()))
              .withColumns({"gx": F.col("gx") + F.col("__o.dx"),
                            "gy": F.col("gy") + F.col("__o.dy"),
                            "gz": F.col("gz") + F.col("__o.dz")})
              .drop("__o"))


def nearest_candidates(centroids: DataFrame, points: DataFrame,
                       lat: str = "latitude", lon: str = "longitude",
                       plat: str = "sensor_lat", plon: str = "sensor_lon",
                       relative_error: float = 0.0, error_km: float = 0.0) -> DataFrame:
    """The (centroid, point) pairs to compare for ``nearest_points``, a few for each centroid.
    """
    levels = F.sequence(F.lit(0), F.lit(SPHERE_LEVELS - 1))
    p = _with_unit(_finite_points(points, plat, plon).select(plat, plon).distinct(),
                   plat, plon, "__p")
    occupied = _neighbours(
        spread(p).withColumn("level", F.explode(levels))
         .select("level", *_cells3("__p", _sphere_side(F.col("level"))))
    ).select("level", "gx", "gy", "gz").distinct()
    c = _with_unit(_finite_points(centroids, lat, lon), lat, lon, "__c")
    ckeys = [x for x in c.columns]
    cl = (spread(c).withColumn("level", F.explode(levels))
           .select(*ckeys, "level", *_cells3("__c", _sphere_side(F.col("level")))))
    first = (cl.join(occupied, ["level", "gx", "gy", "gz"], "left_semi")
               .groupBy(*ckeys).agg(F.min("level").alias("k0")))
    search = _neighbours(spread(first).withColumn("level", F.col("k0") + 2)
                              .select(*ckeys, "level",
                                      *_cells3("__c", _sphere_side(F.col("level")))))
    keys = [x for x in ckeys if not x.startswith("__c")]
    placed = (spread(p).withColumn("level", F.explode(F.sequence(F.lit(2 - 2 * BOX_DEPTH), F.lit(SPHERE_LEVELS + 1))))
              .select("*", *_cells3("__p", _sphere_side(F.col("level")))))
    inner = [grid_index(F.col(f"__p{a}"), _sphere_side(F.col("level") - BOX_DEPTH)).alias(f"b{a}") for a in "xyz"]
    boxes = (placed.where(F.col("level") >= 2 - BOX_DEPTH).select("*", *inner)
             .groupBy("level", "gx", "gy", "gz", "bx", "by", "bz")
             .agg(*[F.min(f"__p{a}").alias(f"lo{a}") for a in "xyz"],
                  *[F.max(f"__p{a}").alias(f"hi{a}") for a in "xyz"],
                  F.min(F.struct(F.col(plat).alias("a"), F.col(plon).alias("b"))).alias("member")))
    gap2 = sum((F.pow(F.greatest(F.col(f"lo{a}") - F.col(f"__c{a}"), F.col(f"__c{a}") - F.col(f"hi{a}"),
                                 F.lit(0.0)), F.lit(2.0)) for a in "xyz"), F.lit(0.0))

    def inner_cells(cells: DataFrame) -> DataFrame:
        """The smaller cells inside ``cells`` that may hold a point so near that the nearest member known is not good enough."""
        near = (cells.join(boxes, ["level", "gx", "gy", "gz"])
                .select(*ckeys, (F.col("level") - BOX_DEPTH).alias("level"), *[F.col(f"b{a}").alias(f"g{a}") for a in "xyz"],
                        km_for_chord(F.sqrt(gap2)).alias("__gap"),
                        haversine_km(F.col(lat), F.col(lon), F.col("member.a"), F.col("member.b")).alias("__member"))
                .withColumn("__least", F.min("__member").over(Window.partitionBy(*keys))))
        return near.where((F.col("__member") == F.col("__least"))
                          | (F.col("__gap") * (1 + relative_error) + error_km <= F.col("__least") + _GAP_SLACK_KM)
                          ).drop("__gap", "__member", "__least")

    return (inner_cells(inner_cells(search)).join(placed.select(plat, plon, "level", "gx", "gy", "gz"),
                                                  ["level", "gx", "gy", "gz"])
            .select(*keys, plat, plon))


def nearest_points(centroids: DataFrame, points: DataFrame,
                   lat: str = "latitude", lon: str = "longitude",
                   plat: str = "sensor_lat", plon: str = "sensor_lon",
                   relative_error: float = 0.0, error_km: float = 0.0) -> DataFrame:
    """The nearest point to each centroid by great-circle distance, with ``distance_km``.

    Ties go to the smaller point latitude, then longitude.  ``centroids`` keeps
    its other columns; every centroid gets a row when any point exists.

    With an allowed error, some point at most ``d * (1 + relative_error) + error_km``
    away is found, where ``d`` is the least distance, and fewer points are compared.
    """
    pairs = nearest_candidates(centroids, points, lat, lon, plat, plon, relative_error, error_km)
    dist = haversine_km(F.col(lat), F.col(lon), F.col(plat), F.col(plon))
    best = (pairs.groupBy(*centroids.columns)
                 .agg(F.min(F.struct(dist.alias("d"), F.col(plat).alias("a"),
                                     F.col(plon).alias("b"))).alias("best")))
    return best.select(*centroids.columns, F.col("best.a").alias(plat), F.col("best.b").alias(plon),
                       F.col("best.d").alias("distance_km"))


def points_within_km(centroids: DataFrame, points: DataFrame, radius_km: float,
                     lat: str = "latitude", lon: str = "longitude",
                     plat: str = "sensor_lat", plon: str = "sensor_lon") -> DataFrame:
    """Every (centroid, point) pair at most ``radius_km`` apart, with ``distance_km``."""
    side = F.lit(chord_for_km(radius_km) * 1.001)
    p = _with_unit(_finite_points(points, plat, plon).select(plat, plon).distinct(),
                   plat, plon, "__p")
    pc = p.select(plat, plon, *_cells3("__p", side))
    c = _with_unit(_finite_points(centroids, lat, lon), lat, lon, "__c")
    keys = [x for x in c.columns if not x.startswith("__c")]
    cc = _neighbours(c.select(*keys, *_cells3("__c", side)))
    dist = haversine_km(F.col(lat), F.col(lon), F.col(plat), F.col(plon))
    return (cc.join(pc, ["gx", "gy", "gz"])
              .withColumn("distance_km", dist)
              .where(F.col("distance_km") <= F.lit(radius_km))
              .select(*keys, plat, plon, "distance_km"))


# Farthest-pair search: cells of side 2 * 2**-level on the unit sphere.  Two
# distinct positions still sharing a cell at the last level lie within about
# 1e-15 radii of each other and are taken at their representatives' distance.
FARTHEST_MAX_LEVEL = 52
# Relative slack on the pruning bound, far above double rounding of chords.
_PRUNE_SLACK = 1e-9
# A cell pair whose point counts multiply to at most this is settled by comparing
# its points directly; only larger pairs are split further.
FARTHEST_DIRECT_PAIRS = 4096


def _cell_boxes(active: DataFrame) -> DataFrame:
    """Per group and cell at the group's level: count, bounding box and one representative."""
    side = F.lit(2.0) * F.pow(F.lit(2.0), -F.col("level").cast("double"))
    return (active.select("key", "level", "lat", "lon", "x", "y", "z",
                          *[grid_index(F.col(a), side).alias(f"c{a}") for a in "xyz"])
                  .groupBy("key", "level", "cx", "cy", "cz")
                  .agg(F.count(F.lit(1)).alias("n"),
                       *[F.min(a).alias(f"lo{a}") for a in "xyz"],
                       *[F.max(a).alias(f"hi{a}") for a in "xyz"],
                       F.min(F.struct("lat", "lon", "x", "y", "z")).alias("rep")))


def _side(df: DataFrame, tag: str) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in ("key", "level") else f"{tag}_{c}")
                       for c in df.columns])


def _pair_bounds(pairs: DataFrame) -> DataFrame:
    """Add ``ub`` (largest chord any two points of the two boxes can have) and ``cand``."""
    ub2 = None
    for a in "xyz":
        d = F.greatest(F.abs(F.col(f"a_hi{a}") - F.col(f"b_lo{a}")),
                       F.abs(F.col(f"b_hi{a}") - F.col(f"a_lo{a}")))
        ub2 = d * d if ub2 is None else ub2 + d * d
    chord2 = None
    for a in "xyz":
        d = F.col(f"a_rep.{a}") - F.col(f"b_rep.{a}")
        chord2 = d * d if chord2 is None else chord2 + d * d
    cand = F.struct(F.sqrt(chord2).alias("chord"),
                    F.col("a_rep.lat").alias("a_lat"), F.col("a_rep.lon").alias("a_lon"),
                    F.col("b_rep.lat").alias("b_lat"), F.col("b_rep.lon").alias("b_lon"))
    return pairs.withColumns({"ub": F.sqrt(ub2), "cand": cand})


def _direct_pairs(pairs: DataFrame, located: DataFrame) -> DataFrame:
    """The longest chord between the points of each given cell pair, as ``key, cand``."""
    pts = located.select("key", "cx", "cy", "cz", "lat", "lon", "x", "y", "z")
    a = pts.select("key", *[F.col(c).alias(f"a_{c}") for c in pts.columns if c != "key"])
    b = pts.select("key", *[F.col(c).alias(f"b_{c}") for c in pts.columns if c != "key"])
    cells = pairs.select("key", *[f"{t}_c{x}" for t in "ab" for x in "xyz"])
    joined = (cells.join(a, ["key", "a_cx", "a_cy", "a_cz"])
                   .join(b, ["key", "b_cx", "b_cy", "b_cz"]))
    chord2 = None
    for x in "xyz":
        d = F.col(f"a_{x}") - F.col(f"b_{x}")
        chord2 = d * d if chord2 is None else chord2 + d * d
    cand = F.struct(F.sqrt(chord2).alias("chord"), F.col("a_lat").alias("a_lat"),
                    F.col("a_lon").alias("a_lon"), F.col("b_lat").alias("b_lat"),
                    F.col("b_lon").alias("b_lon"))
    return joined.groupBy("key").agg(F.max(cand).alias("cand"))


def farthest_pairs(points: DataFrame, key: str = "zip", lat: str = "latitude",
                   lon: str = "longitude") -> DataFrame:
    """The farthest-apart pair of distinct positions of each group with two or more.

    Distance is great-circle, ranked by chord on the unit sphere (the same
    order).  Returns ``key, a_lat, a_lon, b_lat, b_lon``.  Positions with a
    null, NaN or infinite coordinate are ignored.

    Each group starts at the level whose cells are as wide as its extent, so
    its positions fall in at most eight cells.  Per level, every surviving
    pair of cells is split into the pairs of their child cells; the best real
    pair (between the cells' representatives) gives a lower bound, and a cell
    pair whose boxes cannot hold a longer chord is dropped.  A cell pair with
    at most ``FARTHEST_DIRECT_PAIRS`` point pairs is settled exactly by
    comparing its points and leaves the search, so crowded cells alone are
    split further.
    """
    pts = (_finite_points(points, lat, lon)
           .select(F.col(key).alias("key"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
           .distinct())
    pts = _with_unit(pts, "lat", "lon", "")
    extent = F.greatest(*[F.max(a) - F.min(a) for a in "xyz"])
    start = (pts.groupBy("key")
                .agg(F.count(F.lit(1)).alias("n"), extent.alias("extent"))
                .where(F.col("n") >= 2)
                .select("key", F.when(F.col("extent") > 0, F.least(
                    F.greatest(F.floor(F.log2(F.lit(2.0) / F.col("extent"))), F.lit(0)),
                    F.lit(FARTHEST_MAX_LEVEL))).otherwise(F.lit(FARTHEST_MAX_LEVEL))
                    .cast("int").alias("level")))
    active = cut_lineage(pts.join(start, "key"))
    survivors = None
    best = None
    while True:
        cells = cut_lineage(_cell_boxes(active))
        if survivors is None:
            a, b = _side(cells, "a"), _side(cells, "b")
            pairs = a.join(b, ["key", "level"]).where(
                F.struct("a_cx", "a_cy", "a_cz") <= F.struct("b_cx", "b_cy", "b_cz"))
        else:
            kids = cells.withColumns({f"p{a}": F.floor(F.col(f"c{a}") / 2) for a in "xyz"})
            parents = survivors.select(
                "key", *[F.col(f"{t}_c{a}").alias(f"{t}_p{a}") for t in "ab" for a in "xyz"])
            same_parent = ((F.col("a_px") == F.col("b_px")) & (F.col("a_py") == F.col("b_py"))
                           & (F.col("a_pz") == F.col("b_pz")))
            pairs = (parents
                     .join(_side(kids, "a").drop("level"), ["key", "a_px", "a_py", "a_pz"])
                     .join(_side(kids, "b"), ["key", "b_px", "b_py", "b_pz"])
                     .where(~same_parent | (F.struct("a_cx", "a_cy", "a_cz")
                                            <= F.struct("b_cx", "b_cy", "b_cz")))
                     .drop(*[f"{t}_p{a}" for t in "ab" for a in "xyz"]))
        same = ((F.col("a_cx") == F.col("b_cx")) & (F.col("a_cy") == F.col("b_cy"))
                & (F.col("a_cz") == F.col("b_cz")))
        pairs = cut_lineage(_pair_bounds(pairs.where(~(same & (F.col("a_n") == 1)))))
        direct = F.col("a_n") * F.col("b_n") <= F.lit(FARTHEST_DIRECT_PAIRS)
        side = F.lit(2.0) * F.pow(F.lit(2.0), -F.col("level").cast("double"))
        located = active.withColumns({f"c{a}": grid_index(F.col(a), side) for a in "xyz"})
        settled = _direct_pairs(pairs.where(direct), located)
        round_best = (pairs.select("key", "cand").unionByName(settled)
                      .groupBy("key").agg(F.max("cand").alias("best")))
        best = round_best if best is None else best.unionByName(round_best)
        best = cut_lineage(best.groupBy("key").agg(F.max("best").alias("best")))
        bound = F.col("best.chord") * F.lit(1.0 - _PRUNE_SLACK)
        survivors = cut_lineage(
            pairs.where(~direct & (F.col("level") < FARTHEST_MAX_LEVEL))
                 .join(best, "key")
                 .where(F.col("ub") >= bound)
                 .select("key", "level", *[f"{t}_c{a}" for t in "ab" for a in "xyz"]))
        if survivors.isEmpty():
            break
        live = (survivors.select("key", *[F.col(f"a_c{a}").alias(f"c{a}") for a in "xyz"])
                .unionByName(survivors.select("key", *[F.col(f"b_c{a}").alias(f"c{a}")
                                                       for a in "xyz"]))
                .distinct())
        active = cut_lineage(located.join(live, ["key", "cx", "cy", "cz"], "left_semi")
                                    .drop("cx", "cy", "cz")
                                    .withColumn("level", F.col("level") + 1))
        survivors = survivors.withColumn("level", F.col("level") + 1)
    return best.select(F.col("key").alias(key), "best.a_lat", "best.a_lon",
                       "best.b_lat", "best.b_lon")
