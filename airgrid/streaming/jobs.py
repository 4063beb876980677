"""Structured Streaming jobs over reading files and report requests as they arrive.

Every job reads a folder where files land, keeps its progress (and any
aggregation state) in a checkpoint folder, and publishes each micro-batch
with ``foreachBatch`` into a batch-scoped folder (see ``published``).  A job
stopped at any point resumes from its checkpoint: each file is read by
exactly one committed batch, and a replayed batch never counts twice.

The ``run_*`` functions process everything that has arrived and return; the
``published_*`` functions read the current published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from airgrid.operators import aggregates, readings, reports, tiers
from airgrid.sources.readings import CORE_READING_COLUMNS, RAW_READING_TYPES
from airgrid.streaming.published import (
    latest_batch_per_group,
    latest_per_key,
    merge_batches,
    publish_batch,
    read_log,
)

_TYPES = {"STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(),
          "DOUBLE": DoubleType(), "FLOAT": FloatType(), "BOOLEAN": BooleanType(),
          "TIMESTAMP_NTZ": TimestampNTZType()}


def _schema(columns: str) -> StructType:
    """A schema from ``name TYPE, ...`` text over the few column types the jobs use."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind.upper()], True))
    return StructType(fields)


REQUEST_SCHEMA = _schema(
    "request_id BIGINT, home_zip STRING, work_zip STRING, start_year INT, start_month INT, "
    "end_year INT, end_month INT, submitted_at TIMESTAMP_NTZ")
SUMS_SCHEMA = _schema(
    "cell STRING, year INT, month INT, dayornight BOOLEAN, toxin STRING, unit STRING, "
    "sum DOUBLE, counts BIGINT")
EXPOSURE_SCHEMA = _schema(
    "zip STRING, year INT, month INT, dayornight BOOLEAN, toxin STRING, average DOUBLE, "
    "unit STRING, counts BIGINT, distance STRING, retired BOOLEAN")
REPORT_SCHEMA = _schema(
    "request_id BIGINT, leg STRING, year INT, month INT, toxin STRING, average DOUBLE, "
    "measure STRING, distance STRING")
QUARANTINE_SCHEMA = _schema(
    ", ".join(f"{c} {RAW_READING_TYPES[c].upper()}" for c in CORE_READING_COLUMNS)
    + ", reason STRING")
TYPED_SCHEMA = _schema(
    "site STRING, cell STRING, lat FLOAT, lon FLOAT, year INT, month INT, hour INT, "
    "dayornight BOOLEAN, toxin STRING, unit STRING, reading FLOAT, source_file STRING")
REVISION_SCHEMA = _schema(
    ", ".join(f"{c} {RAW_READING_TYPES[c].upper()}" for c in readings.REVISION_COLUMNS))


def raw_schema() -> StructType:
    return _schema(", ".join(f"{c} {t}" for c, t in RAW_READING_TYPES.items()))


def reading_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw reading files arriving in ``landing`` (Parquet), read with the declared schema."""
    r = spark.readStream.schema(raw_schema())
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def request_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Report requests arriving in ``landing`` (Parquet)."""
    r = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    """Process all input available now, then stop; raise if the query failed."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


# Sensor-month sums ---------------------------------------------------------

def run_sensor_month_sums(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    """Keep running sums and counts per sensor-month group and publish updated groups.

    The aggregation state holds every group's running totals, so late files
    with old months update old groups; no group is ever closed.
    """
    sums = aggregates.sensor_month_sums(
        readings.typed_readings(reading_stream(spark, landing, files_per_batch)))
    _run(sums.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: _publish_sums(df, output, batch_id)),
         checkpoint)


def _latest_sums(log: DataFrame) -> DataFrame:
    return latest_per_key(log, aggregates.SENSOR_MONTH_KEYS)


def _publish_sums(df: DataFrame, output: str, batch_id: int) -> None:
    publish_batch(df, output, batch_id)
    merge_batches(df.sparkSession, output, SUMS_SCHEMA, batch_id, _latest_sums)


def published_sensor_month_sums(spark: SparkSession, output: str) -> DataFrame:
    """The current sensor-month table: each group's totals from its latest update."""
    return _latest_sums(read_log(spark, output, SUMS_SCHEMA))


# Exposure table ------------------------------------------------------------

def _affected_zips(zip_cells: DataFrame, changed: DataFrame, tier_list) -> DataFrame:
    """ZIPs with a centroid prefix, at any tier, equal to that of a changed occupied cell."""
    def prefixes(df, cell):
        arr = F.array(*[F.struct(F.lit(p).alias("p"), F.substr(F.col(cell), F.lit(1), F.lit(p))
                                 .alias("prefix")) for p, _ in tier_list])
        return df.withColumn("__t", F.explode(arr)).select("*", "__t.p", "__t.prefix").drop("__t")
    cells = prefixes(changed.select("cell").distinct(), "cell").select("p", "prefix").distinct()
    zc = prefixes(zip_cells.where(F.col("zipgeohash").isNotNull()).select("zip", "zipgeohash"),
                  "zipgeohash")
    return zc.join(cells, ["p", "prefix"], "left_semi").select("zip").distinct()


def run_exposure_table(spark: SparkSession, landing: str, zip_cells: DataFrame, sums_output: str,
                       output: str, checkpoint: str, files_per_batch: int | None = None,
                       tier_list=tiers.DEFAULT_TIERS) -> None:
    """Keep the exposure table current as reading files arrive.

    After each batch's sensor-month updates are published, the ZIPs whose
    prefixes touch an updated occupied cell are rebuilt from the current
    sensor-month table and all their rows are replaced at once, so a ZIP that
    moves to a finer tier never shows two tiers.  ``zip_cells`` is static.
    """
    sums = aggregates.sensor_month_sums(
        readings.typed_readings(reading_stream(spark, landing, files_per_batch)))

    def publish(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        _publish_sums(df, sums_output, batch_id)
        current = published_sensor_month_sums(spark, sums_output)
        changed = df.where(F.col("sum").isNotNull() & F.col("cell").isNotNull())
        affected = _affected_zips(zip_cells, changed, tier_list).persist()
        cells = zip_cells.join(affected, "zip", "left_semi")
        rows = tiers.build_exposure(cells, current, tier_list).withColumn("retired", F.lit(False))
        markers = affected.select("zip", *[F.lit(None).cast(f.dataType).alias(f.name)
                                           for f in EXPOSURE_SCHEMA.fields
                                           if f.name not in ("zip", "retired")],
                                  F.lit(True).alias("retired"))
        publish_batch(rows.unionByName(markers), output, batch_id)
        merge_batches(spark, output, EXPOSURE_SCHEMA, batch_id, _latest_exposure)
        affected.unpersist()
        df.unpersist()

    _run(sums.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def _latest_exposure(log: DataFrame) -> DataFrame:
    """Each ZIP's rows from the latest batch that rebuilt it."""
    return latest_batch_per_group(log, "zip").where(~F.col("retired"))


def published_exposure_table(spark: SparkSession, output: str) -> DataFrame:
    """The current exposure table: each ZIP's rows from the latest batch that rebuilt it."""
    return _latest_exposure(read_log(spark, output, EXPOSURE_SCHEMA)).select(*tiers.EXPOSURE_COLUMNS)


# Home/work reports ---------------------------------------------------------

def run_home_work_reports(spark: SparkSession, landing: str, served: DataFrame, output: str,
                          checkpoint: str, files_per_batch: int | None = None) -> None:
    """Answer requests as they arrive, each ``request_id`` once, against the static served table.

    The de-duplication state remembers every answered ``request_id``, so a
    copy arriving in a later batch, late or not, is skipped.
    """
    reqs = request_stream(spark, landing, files_per_batch).dropDuplicates(["request_id"])
    _run(reqs.writeStream.foreachBatch(
        lambda df, batch_id: publish_batch(reports.home_work_reports(df, served), output, batch_id)),
        checkpoint)


def published_home_work_reports(spark: SparkSession, output: str) -> DataFrame:
    return read_log(spark, output, REPORT_SCHEMA).drop("batch_id")


# Quarantine ----------------------------------------------------------------

def run_reading_quarantine(spark: SparkSession, landing: str, quarantine_output: str,
                           typed_output: str, checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Validate arriving files: failing rows to the quarantine table, valid rows typed onward.

    Each table's write reads the batch's files itself, which costs less than keeping the batch in memory.
    """
    def publish(df: DataFrame, batch_id: int) -> None:
        bad, good = readings.typed_split(df)
        publish_batch(bad, quarantine_output, batch_id)
        publish_batch(good, typed_output, batch_id)

    _run(reading_stream(spark, landing, files_per_batch).writeStream.foreachBatch(publish),
         checkpoint)


def published_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return read_log(spark, output, QUARANTINE_SCHEMA).drop("batch_id")


def published_typed(spark: SparkSession, output: str) -> DataFrame:
    return read_log(spark, output, TYPED_SCHEMA).drop("batch_id")


# Latest revisions ----------------------------------------------------------

def run_latest_revisions(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Merge each batch's latest revision per reading key into the stored readings table.

    Each batch publishes its own winners; the stored table resolves every key
    by revision order, not by arrival, so an older revision arriving late
    never replaces a newer one.
    """
    def publish(df: DataFrame, batch_id: int) -> None:
        publish_batch(readings.latest_revisions(df), output, batch_id)
        merge_batches(spark, output, REVISION_SCHEMA, batch_id, readings.pick_latest)

    _run(reading_stream(spark, landing, files_per_batch).writeStream.foreachBatch(publish), checkpoint)


def published_revisions(spark: SparkSession, output: str) -> DataFrame:
    return readings.pick_latest(read_log(spark, output, REVISION_SCHEMA))
