"""Matching ZIPs to sensors by shared geohash prefix, finest tier first.

A ZIP matches at prefix length ``p`` when one of its centroid cells shares its
first ``p`` characters with the cell of a sensor group that has a valid
reading.  Each ZIP is served from the largest ``p`` of the tier list at which
it matches, whatever the toxin or month.

The tier choice is one plan, not a loop with driver round trips:

1. list the distinct occupied ``(precision, prefix)`` pairs of the sensor groups;
2. explode each centroid into its candidate ``(precision, prefix)`` pairs and
   semi-join them to the occupied list;
3. keep each ZIP's largest precision.

The exposure rows then pool the sensor groups once per prefix and month, and once
per distinct set of prefixes where ZIPs have several centroids.  Only the finished
rows are handed to the ZIPs, so nothing is aggregated after that fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.geohash import cell_prefix
from airgrid.functions.parsing import weighted_mean

# Geohash prefix lengths tried, finest first, with the label each tier is served under.
DEFAULT_TIERS = ((6, "610m"), (5, "2.4km"), (4, "20km"), (3, "78km"))

EXPOSURE_KEYS = ["zip", "year", "month", "dayornight", "toxin", "unit"]
EXPOSURE_COLUMNS = ["zip", "year", "month", "dayornight", "toxin", "average", "unit",
                    "counts", "distance"]
GROUP_KEYS = ["year", "month", "dayornight", "toxin", "unit"]


def tier_label(precision, tiers=DEFAULT_TIERS):
    """Column giving the tier label of a precision column."""
    expr = None
    for p, label in tiers:
        expr = (F.when(precision == p, F.lit(label)) if expr is None
                else expr.when(precision == p, F.lit(label)))
    return expr


def _explode_prefixes(df: DataFrame, cell: str, tiers) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(p).alias("precision"), cell_prefix(F.col(cell), p).alias("prefix"))
        for p, _ in tiers
    ])
    return df.withColumn("__tier", F.explode(pairs)).select(
        "*", F.col("__tier.precision").alias("precision"), F.col("__tier.prefix").alias("prefix")
    ).drop("__tier")


def occupied_groups(sums: DataFrame) -> DataFrame:
    """Sensor-month groups with at least one valid reading and a known cell."""
    return sums.where(F.col("sum").isNotNull() & F.col("cell").isNotNull())


def occupied_prefixes(groups: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Distinct ``(precision, prefix)`` pairs of occupied sensor cells."""
    cells = groups.select("cell").distinct()
    return _explode_prefixes(cells, "cell", tiers).select("precision", "prefix").distinct()


def zip_match_tiers(zip_cells: DataFrame, groups: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Each matched ZIP with its finest matching ``precision`` and tier ``distance``."""
    occupied = occupied_prefixes(groups, tiers)
    candidates = _explode_prefixes(
        zip_cells.where(F.col("zipgeohash").isNotNull()).select("zip", "zipgeohash"),
        "zipgeohash", tiers,
    )
    matched = candidates.join(occupied, ["precision", "prefix"], "left_semi")
    best = matched.groupBy("zip").agg(F.max("precision").alias("precision"))
    return best.withColumn("distance", tier_label(F.col("precision"), tiers))


def _pool_by_prefix(groups: DataFrame, needed: DataFrame, tiers) -> DataFrame:
    """Sensor groups summed per ``(precision, prefix)`` and month keys, for needed prefixes."""
    exploded = _explode_prefixes(groups.select("cell", *GROUP_KEYS, "sum", "counts"), "cell", tiers)
    return (exploded.join(needed, ["precision", "prefix"], "left_semi")
                    .groupBy("precision", "prefix", *GROUP_KEYS)
                    .agg(F.sum("sum").alias("sum"), F.sum("counts").alias("counts")))


def _pool_for_zips(zip_prefix: DataFrame, groups: DataFrame, tiers, toxins: DataFrame | None = None) -> DataFrame:
    """Exposure rows of ZIPs from their prefixes (zip, precision, distance, prefix).

    ``toxins`` (zip, precision, toxin) restricts each ZIP to some toxins per tier.
    The last join fans out: each ZIP meets every month row of its prefixes.  Its
    inputs are small, and adaptive execution would put the whole fan-out into a few
    tasks, so both ask for a fixed number of partitions.  Even so, it can still end up in one task.
    """
    needed = zip_prefix.select("precision", "prefix").distinct()
    pooled = _pool_by_prefix(groups, needed, tiers)
    # A prefix is listed once for every centroid that has it, since each contributes.
    zips = zip_prefix.groupBy("zip", "precision", "distance").agg(F.sort_array(F.collect_list("prefix")).alias("prefixes"))
    sets = zips.select("precision", "prefixes").distinct().withColumn("prefix", F.explode("prefixes"))
    rows = (sets.join(pooled, ["precision", "prefix"])
            .groupBy("precision", "prefixes", *GROUP_KEYS)
            .agg(F.sum("sum").alias("sum"), F.sum("counts").cast("long").alias("counts"))
            .withColumn("average", weighted_mean(F.col("sum"), F.col("counts"))))
    keys = ["precision", "prefixes"]
    if toxins is not None:
        zips, keys = zips.join(toxins, ["zip", "precision"]), [*keys, "toxin"]
    n = int(zip_prefix.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return zips.repartition(n, *keys).join(rows.repartition(n, *keys), keys).select(*EXPOSURE_COLUMNS)


def build_exposure(zip_cells: DataFrame, sums: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Monthly exposure rows per ZIP from the finest tier that has data.

    ``zip_cells`` holds distinct centroids with ``zipgeohash``; ``sums`` is the
    sensor-month partial aggregate.  Each matching (centroid, group) pair
    contributes once; ZIPs that match no tier give no rows.
    """
    groups = occupied_groups(sums)
    chosen = zip_match_tiers(zip_cells, groups, tiers)
    zip_prefix = (zip_cells.where(F.col("zipgeohash").isNotNull())
                  .join(chosen, "zip")
                  .select("zip", "precision", "distance",
                          F.substr("zipgeohash", F.lit(1), F.col("precision")).alias("prefix")))
    return _pool_for_zips(zip_prefix, groups, tiers)


def hidden_toxins(zip_cells: DataFrame, sums: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Exposure rows for toxins that a ZIP's own tier never measured, from the finest tier that did.

    A ZIP is served from its finest tier with any data, which hides toxins that only
    farther sensors measure.  ZIPs without a tier of their own get no rows.
    """
    groups = occupied_groups(sums).where(F.col("toxin").isNotNull())
    located = zip_cells.where(F.col("zipgeohash").isNotNull()).select("zip", "zipgeohash")
    prefixes = _explode_prefixes(located, "zipgeohash", tiers)
    measured = _explode_prefixes(groups.select("cell", "toxin").distinct(), "cell", tiers).select(
        "precision", "prefix", "toxin").distinct()
    finest = (prefixes.select("zip", "precision", "prefix").distinct().join(measured, ["precision", "prefix"])
              .groupBy("zip", "toxin").agg(F.max("precision").alias("precision")))
    own = zip_match_tiers(zip_cells, occupied_groups(sums), tiers).select("zip", F.col("precision").alias("own"))
    hidden = finest.join(own, "zip").where("precision < own").select("zip", "precision", "toxin")
    used = (prefixes.join(hidden.select("zip", "precision").distinct(), ["zip", "precision"], "left_semi")
            .select("zip", "precision", tier_label(F.col("precision"), tiers).alias("distance"), "prefix"))
    return _pool_for_zips(used, groups, tiers, hidden)


def pooled_means_at_precision(zip_cells: DataFrame, sums: DataFrame, precision: int,
                              tiers=DEFAULT_TIERS) -> DataFrame:
    """Exposure rows with every ZIP pooled at one prefix length, without tier fallback."""
    label = dict(tiers)[precision]
    groups = occupied_groups(sums)
    zip_prefix = (zip_cells.where(F.col("zipgeohash").isNotNull())
                  .select("zip", F.lit(precision).alias("precision"), F.lit(label).alias("distance"),
                          cell_prefix(F.col("zipgeohash"), precision).alias("prefix")))
    return _pool_for_zips(zip_prefix, groups, ((precision, label),))


def unmatched_zips(clean: DataFrame, zip_cells: DataFrame, sums: DataFrame,
                   tiers=DEFAULT_TIERS) -> DataFrame:
    """Distinct clean ZIPs that match no tier, including ZIPs with only null cells."""
    chosen = zip_match_tiers(zip_cells, occupied_groups(sums), tiers)
    return clean.select("zip").distinct().join(chosen, "zip", "left_anti")


def tier_counts(clean: DataFrame, zip_cells: DataFrame, sums: DataFrame,
                tiers=DEFAULT_TIERS) -> DataFrame:
    """Number of distinct clean ZIPs per tier label, plus ``none`` for unmatched ZIPs.

    Every label appears, with zero where no ZIP uses it.
    """
    spark = clean.sparkSession
    chosen = zip_match_tiers(zip_cells, occupied_groups(sums), tiers)
    zips = clean.select("zip").distinct()
    labelled = zips.join(chosen, "zip", "left").select(
        F.coalesce(F.col("distance"), F.lit("none")).alias("distance")
    )
    counted = labelled.groupBy("distance").agg(F.count(F.lit(1)).alias("zips"))
    labels = spark.createDataFrame([(lab,) for _, lab in tiers] + [("none",)], "distance string")
    return labels.join(counted, "distance", "left").select(
        "distance", F.coalesce(F.col("zips"), F.lit(0)).cast("long").alias("zips")
    )


def zips_per_prefix(zip_cells: DataFrame, sums: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Fan-out of the exposure join: ZIPs and sensor groups per used ``(distance, prefix)``."""
    groups = occupied_groups(sums)
    chosen = zip_match_tiers(zip_cells, groups, tiers)
    occupied = occupied_prefixes(groups, tiers)
    used = (zip_cells.where(F.col("zipgeohash").isNotNull())
            .join(chosen, "zip")
            .select("zip", "precision", "distance",
                    F.substr("zipgeohash", F.lit(1), F.col("precision")).alias("prefix"))
            .join(occupied, ["precision", "prefix"], "left_semi"))
    zips = used.groupBy("distance", "precision", "prefix").agg(
        F.countDistinct("zip").alias("zips"))
    needed = zips.select("precision", "prefix").distinct()
    group_counts = (_explode_prefixes(groups.select("cell"), "cell", tiers)
                    .join(needed, ["precision", "prefix"], "left_semi")
                    .groupBy("precision", "prefix").agg(F.count(F.lit(1)).alias("groups")))
    return zips.join(group_counts, ["precision", "prefix"], "left").select(
        "distance", F.col("prefix").alias("cell_prefix"), "zips",
        F.coalesce(F.col("groups"), F.lit(0)).cast("long").alias("groups"),
    )
