"""Monthly aggregates of typed readings.

The sensor-month partial aggregate carries a ``sum`` and a ``counts`` column
instead of a mean, so it can be merged across files, runs and geohash tiers
without re-reading raw rows.  Spark computes it with a map-side partial
aggregate: each task collapses its rows per group before the shuffle, which
also absorbs a site that holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.parsing import local_date
from airgrid.operators.readings import typed_readings

SENSOR_MONTH_KEYS = ["cell", "year", "month", "dayornight", "toxin", "unit"]
SENSOR_MONTH_COLUMNS = SENSOR_MONTH_KEYS + ["sum", "counts"]


def sensor_month_sums(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sum and count of valid readings per cell, month, day flag, toxin and unit.

    Every typed row counts; null keys form their own groups.  ``sum`` is null
    when a group has no valid reading and ``counts`` is then 0.  ``keep`` names further
    columns to group by.
    """
    return typed.groupBy(*keep, *SENSOR_MONTH_KEYS).agg(
        F.sum(F.col("reading").cast("double")).alias("sum"),
        F.count("reading").alias("counts"),
    )


def merge_sensor_month_sums(*parts: DataFrame) -> DataFrame:
    """Merge partial sensor-month tables by adding sums and counts per group."""
    stacked = parts[0].select(*SENSOR_MONTH_COLUMNS)
    for p in parts[1:]:
        stacked = stacked.unionByName(p.select(*SENSOR_MONTH_COLUMNS))
    return stacked.groupBy(*SENSOR_MONTH_KEYS).agg(
        F.sum("sum").alias("sum"),
        F.sum("counts").cast("long").alias("counts"),
    )


def national_monthly_means(typed: DataFrame) -> DataFrame:
    """Mean reading per month, day flag, toxin and unit over all sensors."""
    valid = typed.where(F.col("reading").isNotNull() & F.col("year").isNotNull()
                        & F.col("month").isNotNull())
    return valid.groupBy("year", "month", "dayornight", "toxin", "unit").agg(
        F.avg(F.col("reading").cast("double")).alias("mean"),
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("cell").alias("cells"),
    )


def sensor_completeness(raw: DataFrame) -> DataFrame:
    """Share of the hours of each month in which a cell reported a valid reading.

    Each distinct (date, hour) counts once, whatever the number of repeats or
    co-located instruments; the share divides by 24 times the month's days.
    """
    typed = typed_readings(raw, keep=("date_local",))
    valid = typed.where(
        F.col("cell").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
        & F.col("hour").isNotNull() & F.col("toxin").isNotNull() & F.col("unit").isNotNull()
        & F.col("reading").isNotNull()
    )
    hours = (valid.select("cell", "toxin", "unit", "year", "month",
                          local_date("date_local").alias("day"), "hour")
                  .distinct()
                  .groupBy("cell", "toxin", "unit", "year", "month")
                  .agg(F.count(F.lit(1)).alias("hours")))
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return hours.withColumn("completeness", F.col("hours") / (F.lit(24.0) * days))

