"""What the hourly values of single sites show: daily peaks, wind sectors and the error of each tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.geohash import cell_prefix
from airgrid.functions.parsing import local_date
from airgrid.operators.readings import hourly_values
from airgrid.operators.tiers import DEFAULT_TIERS, GROUP_KEYS, occupied_groups

SITE = ["state_code", "county_code", "site_num"]
SERIES = [*SITE, "parameter_code", "poc", "units_of_measure"]
DAY_HOURS = 24
WINDOW_HOURS = 8
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def eight_hour_peaks(latest: DataFrame, min_hours: int) -> DataFrame:
    """The highest eight-hour mean of each series and day, among windows with ``min_hours`` values.

    A window belongs to the day it starts on, so each day is joined by the first
    hours of the next.  A day's readings are added up in one row with a place for each hour,
    so a task holds and exchanges days and not hours, and a long series is never gathered
    in one task.  The earliest of tied windows wins.
    """
    hour_means = [F.avg(F.when(F.col("hour") == h, F.col("sample_measurement"))) for h in range(DAY_HOURS)]
    hours = hourly_values(latest).groupBy(*SERIES, "date_local").agg(F.array(*hour_means).alias("values"))
    day, nothing = local_date("date_local"), F.lit(None).cast("double")
    own = F.concat("values", F.array_repeat(nothing, WINDOW_HOURS - 1))
    early = F.concat(F.array_repeat(nothing, DAY_HOURS), F.slice("values", 1, WINDOW_HOURS - 1))
    places = F.array(F.struct(day.alias("day"), own.alias("values")), F.struct(F.date_sub(day, 1).alias("day"), early.alias("values")))
    # Only one of the rows that meet here has a value for an hour.
    joined = [F.max(F.get("values", F.lit(h))) for h in range(DAY_HOURS + WINDOW_HOURS - 1)]
    days = (hours.select(*SERIES, F.inline(places)).where(F.exists("values", lambda v: v.isNotNull()))
            .groupBy(*SERIES, "day").agg(F.array(*joined).alias("values")))
    windows = F.transform(F.sequence(F.lit(0), F.lit(DAY_HOURS - 1)), lambda start: F.struct(
        start.alias("start"), F.array_compact(F.slice("values", start + 1, WINDOW_HOURS)).alias("held")))
    means = F.transform(F.filter(windows, lambda w: F.size(w["held"]) >= min_hours), lambda w: F.struct(
        (F.aggregate(w["held"], F.lit(0.0), lambda total, v: total + v) / F.size(w["held"])).alias("mean"),
        (-w["start"]).alias("start")))
    return (days.select(*SERIES, "day", means.alias("means")).where(F.size("means") > 0)
            .withColumn("best", F.array_max("means"))
            .select(*SERIES, F.col("day").cast("string").alias("date_local"), F.col("best.mean").alias("peak"),
                    (-F.col("best.start")).alias("peak_hour"), F.size("means").cast("long").alias("windows")))


def by_wind_direction(latest: DataFrame, wind_codes: DataFrame) -> DataFrame:
    """The mean of each site's other readings per sector that the wind came from in the same hour.

    ``wind_codes`` (parameter_code) tells which readings are wind directions.  Both
    kinds are summed per hour first, so hours with many instruments make no pairs.  An
    hour's sums then meet in one row, so the readings are worked through once.
    """
    value = F.col("sample_measurement")
    hour = [*SITE, "date_local", "hour"]
    codes = F.broadcast(wind_codes.select("parameter_code", F.lit(True).alias("wind")).distinct())
    rows = (hourly_values(latest).dropna(subset=SITE).join(codes, "parameter_code", "left")
            .where(F.col("wind").isNull() | value.between(0, 360)))
    sector = F.element_at(F.array(*map(F.lit, SECTORS)), (F.floor((value + 22.5) % 360 / 45) + 1).cast("int"))
    sums = (rows.groupBy(*hour, "parameter_code", "units_of_measure", F.when(F.col("wind"), sector).alias("sector"))
            .agg(F.sum(value).alias("total"), F.count("*").alias("readings")))
    is_wind = F.col("sector").isNotNull()
    hours = sums.groupBy(*hour).agg(
        F.collect_list(F.when(is_wind, F.struct("sector", F.col("readings").alias("times")))).alias("winds"),
        F.collect_list(F.when(~is_wind, F.struct("parameter_code", "units_of_measure", "total", "readings"))).alias("others"))
    met = hours.where(F.size("winds") > 0).select(*SITE, "winds", F.inline("others")).select("*", F.inline("winds"))
    pairs = F.sum(F.col("readings") * F.col("times"))
    return met.groupBy(*SITE, "parameter_code", "units_of_measure", "sector").agg(
        (F.sum(F.col("total") * F.col("times")) / pairs).alias("average"), pairs.alias("pairs"))


def tier_errors(sums: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """How far the mean that a tier would give lies from what a sensor itself measured.

    At each tier a sensor is estimated from the sensors that share its prefix but not
    the next finer one, as for a ZIP that has no nearer sensor.  A prefix has at most
    1,024 parts.  Their sums before and after the sensor's own part are added up, since
    taking one large sum from another would lose digits.
    """
    groups = occupied_groups(sums)
    finer = [None, *[p for p, _ in tiers[:-1]]]
    levels = F.array(*[F.struct(F.lit(label).alias("distance"), cell_prefix(F.col("cell"), p).alias("prefix"),
                                (cell_prefix(F.col("cell"), q) if q else F.col("cell")).alias("part"))
                       for (p, label), q in zip(tiers, finer)])
    placed = groups.select(*GROUP_KEYS, "sum", "counts", F.inline(levels))
    parts = placed.groupBy("distance", "prefix", "part", *GROUP_KEYS).agg(F.sum("sum").alias("sum"), F.sum("counts").alias("counts"))
    ordered = Window.partitionBy("distance", "prefix", *GROUP_KEYS).orderBy("part")
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(1, Window.unboundedFollowing)

    def others(column):
        return F.coalesce(F.sum(column).over(before), F.lit(0)) + F.coalesce(F.sum(column).over(after), F.lit(0))

    estimates = (parts.select("distance", "part", *GROUP_KEYS, others("sum").alias("other_sum"), others("counts").alias("others"))
                 .where("others > 0")
                 .select((F.col("other_sum") / F.col("others")).alias("estimate"),
                         *[F.col(c).alias(f"of_{c}") for c in ("distance", "part", *GROUP_KEYS)]))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("distance", "part", *GROUP_KEYS)]
    own = F.col("sum") / F.col("counts")
    return placed.join(estimates, same).groupBy("distance", "toxin", "unit").agg(
        F.count("*").alias("comparisons"), F.avg(own).alias("mean_value"), F.avg(F.abs(F.col("estimate") - own)).alias("mean_error"))
