"""Typing, validation and de-duplication of raw hourly readings.

These are narrow transformations (no shuffle) except the two de-duplications,
which shuffle once by site and local day, and what is computed per site and day
from their results, which shuffles no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.geohash import with_geohash
from airgrid.functions.parsing import (
    float32,
    float32_in_range,
    is_day,
    local_date,
    local_hour,
    site_id,
)
from airgrid.operators.partitioning import by_site_and_day
from airgrid.sources.readings import CORE_READING_COLUMNS

TYPED_COLUMNS = ["cell", "lat", "lon", "year", "month", "hour", "dayornight", "toxin",
                 "unit", "reading"]

# Validation reasons, in the order they are tested; a row gets the first that applies.
BAD_COORDINATES = "bad_coordinates"
BAD_DATE = "bad_date"
BAD_TIME = "bad_time"
NO_READING = "no_reading"
REASONS = [BAD_COORDINATES, BAD_DATE, BAD_TIME, NO_READING]

REVISION_KEY = ["state_code", "county_code", "site_num", "parameter_code", "poc",
                "date_local", "time_local"]
REVISION_COLUMNS = REVISION_KEY + ["sample_measurement", "units_of_measure",
                                   "date_of_last_change"]


def typed_readings(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Type raw readings: geohash cell, 32-bit coordinates and reading, date parts, hour, day flag.

    One row per input row.  Bad values become null; a null or out-of-range
    coordinate gives a null cell.  ``keep`` names raw columns to carry along
    unchanged in front of the typed ones.
    """
    # The date and hour are columns of their own first, so that each text is parsed once per row.
    typed = raw.select(
        *[F.col(c) for c in keep],
        float32_in_range("latitude", 90.0).alias("lat"),
        float32_in_range("longitude", 180.0).alias("lon"),
        local_date("date_local").alias("__date"),
        local_hour("time_local").alias("hour"),
        F.col("parameter_name").alias("toxin"),
        F.col("units_of_measure").alias("unit"),
        float32("sample_measurement").alias("reading"),
    ).withColumns({"year": F.year("__date"), "month": F.month("__date"), "dayornight": is_day("hour")})
    return with_geohash(typed, "lat", "lon", "cell").select(*keep, *TYPED_COLUMNS)


def typed_with_source(raw: DataFrame) -> DataFrame:
    """Typed readings plus ``source_file`` and the ``site`` identity, for the stored table."""
    with_site = raw.withColumn("site", site_id())
    return typed_readings(with_site, keep=("site", "source_file")).select(
        "site", *TYPED_COLUMNS, "source_file"
    )


def failure_reason(typed_cell: Column, year: Column, hour: Column, reading: Column) -> Column:
    """The first validation reason a typed row fails, or null for a valid row."""
    return (
        F.when(typed_cell.isNull(), F.lit(BAD_COORDINATES))
        .when(year.isNull(), F.lit(BAD_DATE))
        .when(hour.isNull(), F.lit(BAD_TIME))
        .when(reading.isNull(), F.lit(NO_READING))
    )


def with_failure_reason(raw: DataFrame) -> DataFrame:
    """The core raw columns of every row, plus ``reason`` (null for valid rows)."""
    typed = typed_readings(raw, keep=CORE_READING_COLUMNS)
    return typed.select(
        *CORE_READING_COLUMNS,
        failure_reason(F.col("cell"), F.col("year"), F.col("hour"), F.col("reading")).alias("reason"),
    )


def quarantine_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Failing rows with their first reason, and the valid raw rows unchanged."""
    flagged = with_failure_reason(raw)
    bad = flagged.where(F.col("reason").isNotNull())
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def typed_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Failing raw rows with their first reason, and the valid rows typed as in the stored table.

    Both come from one typing of each row.
    """
    core = [c for c in CORE_READING_COLUMNS if c != "source_file"]
    typed = typed_readings(raw.withColumn("site", site_id()), keep=("site", *core, "source_file"))
    flagged = typed.withColumn("reason", failure_reason(*[F.col(c) for c in ("cell", "year", "hour", "reading")]))
    bad = flagged.where(F.col("reason").isNotNull()).select(*CORE_READING_COLUMNS, "reason")
    return bad, flagged.where(F.col("reason").isNull()).select("site", *TYPED_COLUMNS, "source_file")


def validation_report(raw: DataFrame) -> DataFrame:
    """Per source file: rows read, rows failing each reason first, and valid rows."""
    flagged = with_failure_reason(raw)
    counts = [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS]
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *counts,
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
    )


def drop_overlapping_copies(raw: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column but ``source_file``.

    Nulls equal nulls and NaN equals NaN, as in any Spark grouping; the group
    keeps the smallest ``source_file`` in binary order.  The rows are sorted once, where
    a grouping with a text minimum would sort them twice.
    """
    # Zero and negative zero are copies, and both come out as zero.
    raw = raw.select(*[(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in raw.dtypes])
    copies = Window.partitionBy(*[c for c in raw.columns if c != "source_file"]).orderBy(F.col("source_file").asc_nulls_last())
    return (by_site_and_day(raw).withColumn("__rank", F.row_number().over(copies))
            .where(F.col("__rank") == 1).select(*raw.columns))


def latest_revisions(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One reading per site, parameter, instrument and local hour: its latest revision.

    Among a key's rows the winner has the largest ``date_of_last_change`` (null
    lowest), then the largest reading (null and NaN lowest), then the smallest
    unit.  The result is partitioned by site and local day.  ``stored`` is an earlier
    result that ``raw`` is merged into.
    """
    ordered = raw.select(*REVISION_COLUMNS).where(
        F.col("date_local").isNotNull() & F.col("time_local").isNotNull()
    )
    return pick_latest(ordered, stored=stored)


def pick_latest(rows: DataFrame, ties: tuple[str, ...] = (), stored: DataFrame | None = None) -> DataFrame:
    """Reduce rows, and those of ``stored`` if given, to the latest revision per key.

    ``ties`` names further columns to keep.  The smallest of these, in turn, settle
    what is still tied (null and NaN last).
    """
    reading_order = F.when(~F.isnan("sample_measurement"), F.col("sample_measurement"))
    w = Window.partitionBy(*REVISION_KEY).orderBy(
        F.col("date_of_last_change").desc_nulls_last(),
        reading_order.desc_nulls_last(),
        F.col("units_of_measure").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ties],
    )
    return (by_site_and_day(rows, stored).withColumn("__rank", F.row_number().over(w))
                .where(F.col("__rank") == 1)
                .select(*REVISION_COLUMNS, *ties))


def hourly_values(latest: DataFrame) -> DataFrame:
    """The rows with a real date, a valid ``hour`` and a value, from one revision per reading."""
    value = F.col("sample_measurement")
    return (latest.withColumn("hour", local_hour("time_local"))
            .where(local_date("date_local").isNotNull() & F.col("hour").isNotNull()
                   & value.isNotNull() & ~F.isnan(value)))


def daily_summaries(latest: DataFrame) -> DataFrame:
    """One record per site, parameter, instrument, local day and unit.

    ``latest`` holds one revision per reading.  The hours of a day are the bits of one integer.
    """
    value = F.col("sample_measurement")
    rows = hourly_values(latest)
    hours = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("hour"))))
    top = F.max(F.struct(value.alias("value"), (-F.col("hour")).alias("hour")))
    keys = ["state_code", "county_code", "site_num", "parameter_code", "poc", "date_local", "units_of_measure"]
    return (rows.groupBy(*keys)
            .agg(F.count("*").alias("observation_count"), (100.0 * hours / 24).alias("observation_percent"),
                 F.avg(value).alias("arithmetic_mean"), top.alias("top"))
            .select(*keys, "observation_count", "observation_percent", "arithmetic_mean",
                    F.col("top.value").alias("first_max_value"), (-F.col("top.hour")).alias("first_max_hour")))
