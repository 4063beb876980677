"""Writers for the tables the jobs produce.

All writers replace their output in one Spark write (save mode overwrite), so a
repeated run never leaves a doubled copy.  Spark deletes the old files before it
writes, so a run that fails leaves no table; to keep the old one until the new
one is complete, write to a new path and let readers follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the served exposure table in a relational database.
SERVED_DB_COLUMN_TYPES = (
    "zip VARCHAR(6), year INT, month INT, dayornight BOOLEAN, toxin VARCHAR(50), "
    "average DOUBLE, unit VARCHAR(50), counts INT, distance VARCHAR(6)"
)
# Longest text each VARCHAR column of the served table holds.
SERVED_DB_TEXT_LIMITS = {"zip": 6, "toxin": 50, "unit": 50, "distance": 6}
SERVED_COLUMNS = ["zip", "year", "month", "dayornight", "toxin", "average", "unit",
                  "counts", "distance"]


OPEN_FILES = 100  # that one task writes at the same time
_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def several_open_files(spark: SparkSession, most: int = OPEN_FILES) -> Iterator[None]:
    """Let each task of a partitioned write keep the files of several folders open.

    Otherwise every task first sorts its rows by folder, on disk if they are many.
    A task that meets more folders sorts only the rows from there on.
    """
    before = spark.conf.get(_OPEN_FILES_CONF, "0")
    spark.conf.set(_OPEN_FILES_CONF, most)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_CONF, before)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV table with no index column, replacing ``path``."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    """Write Parquet, replacing all of ``path``, whatever overwrite mode the session has."""
    w = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with several_open_files(df.sparkSession):
        w.parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, columns: list[str], buckets: int) -> None:
    """Write a catalog table with Parquet files below ``path``, replacing both.

    Rows with the same ``columns`` lie in the same bucket, and the catalog knows it, so
    jobs that need them together read them without a shuffle.
    """
    w = df.write.mode("overwrite").format("parquet").option("path", path).bucketBy(buckets, *columns)
    with several_open_files(df.sparkSession):
        w.saveAsTable(table)


def write_for_lookup(df: DataFrame, path: str, key: str = "zip", order: tuple[str, ...] = ("year", "month")) -> None:
    """Store a table laid out by ``key``, then ``order``, for fast lookup of one key.

    Rows are range-partitioned on key and order, so each file holds a contiguous
    range, and a busy key can fill several files.  Adaptive execution sizes the
    files by their data.  Rows are sorted within files, so row groups carry
    tight min/max statistics.  A filter on the key is pushed to the scan and
    skips every file and row group whose range excludes it.  The table keeps
    exactly the input columns and replaces earlier output.
    """
    (df.repartitionByRange(key, *order)
       .sortWithinPartitions(key, *order)
       .write.mode("overwrite").parquet(path))


def split_for_database(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that fit the served database column types, and rows too long for them.

    Text is never cut short: a row with any value longer than its column's
    limit goes to the second table whole.
    """
    fits = None
    for c, n in SERVED_DB_TEXT_LIMITS.items():
        ok = F.col(c).isNull() | (F.length(c) <= n)
        fits = ok if fits is None else fits & ok
    rows = df.select(*SERVED_COLUMNS).withColumn("__fits", fits)
    accepted = rows.where("__fits").drop("__fits").withColumn("counts", F.col("counts").cast("int"))
    rejected = rows.where(~F.col("__fits")).drop("__fits")
    return accepted, rejected


def append_to_database(df: DataFrame, url: str, table: str,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Append the exposure rows that fit the served types to a JDBC table in one write.

    The table is created with the served column types if it does not exist.
    Returns the rows that were set aside because a text value is too long.
    """
    accepted, rejected = split_for_database(df)
    (accepted.write.mode("append")
        .option("createTableColumnTypes", SERVED_DB_COLUMN_TYPES)
        .jdbc(url=url, table=table, properties=properties or {}))
    return rejected
