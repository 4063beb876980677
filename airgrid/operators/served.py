"""Operators over the served monthly exposure table.

The served table is loaded by repeated appends, so it can hold the same row
twice (differing only in the load serial ``aqsid``) and a ZIP reloaded under
another tier.  These operators de-duplicate, recombine day and night rows,
check the table's health and compare it with a fresh build.  Every one is a
grouping on the table's own keys with a map-side partial aggregate, so a ZIP
holding a large share of the rows is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.parsing import weighted_mean

SERVED_COLUMNS = ["aqsid", "zip", "year", "month", "dayornight", "toxin", "average", "unit",
                  "counts", "distance"]
VALUE_COLUMNS = [c for c in SERVED_COLUMNS if c != "aqsid"]
EXPOSURE_KEYS = ["zip", "year", "month", "dayornight", "toxin", "unit"]
ALL_DAY_KEYS = ["zip", "year", "month", "toxin", "unit", "distance"]


def distinct_rows(served: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns but ``aqsid``; null equals null."""
    return served.select(*VALUE_COLUMNS).distinct()


def complete_all_day_rows(served: DataFrame) -> DataFrame:
    """Rows usable for all-day means: no null year, month, toxin, unit or distance."""
    cond = None
    for c in ("year", "month", "toxin", "unit", "distance"):
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return served.where(cond)


def weighted_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``weighted`` = sum of average * counts and ``counts`` = sum of counts."""
    return df.groupBy(*keys).agg(
        F.sum(F.col("average") * F.col("counts")).alias("weighted"),
        F.sum("counts").cast("long").alias("counts"),
    )


def all_day(served: DataFrame) -> DataFrame:
    """All-day monthly means per ZIP, recombining day, night and unknown-flag rows.

    Repeated rows each count; tiers (``distance``) are never blended.
    """
    sums = weighted_sums(complete_all_day_rows(served), ALL_DAY_KEYS)
    return sums.select(*ALL_DAY_KEYS, weighted_mean(F.col("weighted"), F.col("counts")).alias("average"),
                       "counts")


def table_checks(served: DataFrame) -> DataFrame:
    """Per ZIP: rows, rows repeating an earlier load, unknown day flags, tiers, months, toxins."""
    copies = served.groupBy(*VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("zip").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.col("n") - 1).cast("long").alias("duplicate_rows"),
        F.sum(F.when(F.col("dayornight").isNull(), F.col("n")).otherwise(0)).cast("long")
        .alias("null_flag_rows"),
        F.countDistinct("distance").alias("tiers"),
        F.countDistinct("year", "month").alias("months"),
        F.countDistinct("toxin").alias("toxins"),
    )


def latest_run(served: DataFrame) -> DataFrame:
    """Each ZIP's rows of the tier of its latest load, each repeated row kept once.

    The latest tier is the ``distance`` of the ZIP's row with the largest
    ``aqsid``; among rows equal but for ``aqsid``, the smallest ``aqsid`` stays.
    The per-ZIP tier table has one row per ZIP, so the join back is broadcast
    once Spark measures it small.
    """
    tier = served.groupBy("zip").agg(F.max_by("distance", "aqsid").alias("__tier"))
    kept = served.join(tier, "zip").where(F.col("distance") == F.col("__tier")).drop("__tier")
    return (kept.groupBy(*VALUE_COLUMNS).agg(F.min("aqsid").alias("aqsid"))
                .select(*SERVED_COLUMNS))


def _key_equal(a: DataFrame, b: DataFrame) -> Column:
    cond = None
    for k in EXPOSURE_KEYS:
        e = a[k].eqNullSafe(b[k])
        cond = e if cond is None else cond & e
    return cond


def served_vs_built(latest: DataFrame, built: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Compare served rows with freshly built rows key by key; null keys equal null keys.

    ``status`` is ``only_served``, ``only_built``, ``changed`` (counts or
    distance differ, or averages differ by more than ``rel_tol`` relative) or
    ``same``.  Where the served side still holds several rows for a key, the
    one with the largest ``aqsid`` is compared.
    """
    s = (latest.groupBy(*EXPOSURE_KEYS)
               .agg(F.max_by(F.struct("average", "counts", "distance"), "aqsid").alias("v"))
               .select(*EXPOSURE_KEYS, F.col("v.average").alias("s_avg"),
                       F.col("v.counts").cast("long").alias("s_counts"),
                       F.col("v.distance").alias("s_dist"), F.lit(True).alias("s_here")))
    b = built.select(*EXPOSURE_KEYS, F.col("average").alias("b_avg"),
                     F.col("counts").cast("long").alias("b_counts"),
                     F.col("distance").alias("b_dist"), F.lit(True).alias("b_here"))
    s_, b_ = s.alias("s"), b.alias("b")
    j = s_.join(b_, _key_equal(s_, b_), "full_outer")
    keys = [F.coalesce(F.col(f"s.{k}"), F.col(f"b.{k}")).alias(k) for k in EXPOSURE_KEYS]
    sa, ba = F.col("s_avg"), F.col("b_avg")
    avg_differs = (
        (sa.isNull() != ba.isNull())
        | (F.abs(sa - ba) > F.lit(rel_tol) * F.greatest(F.abs(sa), F.abs(ba)))
    )
    status = (
        F.when(F.col("b_here").isNull(), F.lit("only_served"))
        .when(F.col("s_here").isNull(), F.lit("only_built"))
        .when(~F.col("s_counts").eqNullSafe(F.col("b_counts"))
              | ~F.col("s_dist").eqNullSafe(F.col("b_dist"))
              | F.coalesce(avg_differs, F.lit(False)), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return j.select(*keys, status.alias("status"), sa.alias("served_average"),
                    ba.alias("built_average"))


def monthly_trend(served: DataFrame) -> DataFrame:
    """Change of each all-day mean against the closest earlier month with data.

    A series is one ZIP, toxin, unit and tier.  Null and NaN means are no data.
    """
    w = Window.partitionBy("zip", "toxin", "unit", "distance").orderBy("year", "month")
    means = all_day(served).where(F.col("average").isNotNull() & ~F.isnan("average")).drop("counts")
    earlier = means.withColumns({f"previous_{c}": F.lag(c).over(w) for c in ("year", "month", "average")})
    return (earlier.where(F.col("previous_year").isNotNull())
            .withColumn("change", F.col("average") - F.col("previous_average"))
            .select("zip", "toxin", "unit", "distance", "year", "month", "average", "previous_year",
                    "previous_month", "previous_average", "change"))


def latest_tiers(served: DataFrame) -> DataFrame:
    """(zip, distance): the tier of each ZIP's row with the largest ``aqsid``."""
    return served.groupBy("zip").agg(F.max_by("distance", "aqsid").alias("distance"))


def tier_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """ZIPs whose tier differs between two runs (zip, distance); null where a run lacks the ZIP."""
    both = old.select("zip", F.col("distance").alias("old_distance")).join(
        new.select("zip", F.col("distance").alias("new_distance")), "zip", "full")
    return both.where(~F.col("old_distance").eqNullSafe(F.col("new_distance")))
