"""Readers for hourly reading exports.

Exports come as headered CSV shards (one folder per export table) and as
download files; both carry the same columns under slightly different header
spellings (``Date Local`` or ``date_local``).  Headers are normalised to
lower-case names with underscores, then columns are selected by name with
declared types, so a shard that orders its columns differently can never
swap values.
"""

from __future__ import annotations

import re
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airgrid.sources.tables import require_columns

# Declared types of the raw reading columns, in export order.
RAW_READING_TYPES = {
    "state_code": "string",
    "county_code": "string",
    "site_num": "string",
    "parameter_code": "int",
    "poc": "int",
    "latitude": "double",
    "longitude": "double",
    "datum": "string",
    "parameter_name": "string",
    "date_local": "string",
    "time_local": "string",
    "date_gmt": "string",
    "time_gmt": "string",
    "sample_measurement": "double",
    "units_of_measure": "string",
    "mdl": "double",
    "uncertainty": "double",
    "qualifier": "string",
    "method_type": "string",
    "method_code": "string",
    "method_name": "string",
    "state_name": "string",
    "county_name": "string",
    "date_of_last_change": "string",
    "source_file": "string",
}

HEADER_READERS = 16  # files whose header is read at the same time

# Columns the exposure jobs need from every reading file.
CORE_READING_COLUMNS = [
    "state_code", "county_code", "site_num", "parameter_code", "poc",
    "latitude", "longitude", "parameter_name", "date_local", "time_local",
    "sample_measurement", "units_of_measure", "date_of_last_change", "source_file",
]


def normalise_header(name: str) -> str:
    """``Date Local`` -> ``date_local``: lower case, runs of non-alphanumerics to ``_``."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def file_layouts(spark: SparkSession, path: str | list[str], fmt: str, options: dict) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` grouped by their column names, in file order.

    Only headers or footers are read, several files at a time.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = [r["path"] for r in found.select("path").collect()]
    columns = lambda file: tuple(spark.read.format(fmt).options(**options).load(file).columns)
    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPool(HEADER_READERS) as pool:
        for file, names in zip(files, pool.map(columns, files)):
            layouts.setdefault(names, []).append(file)
    return layouts


def read_reading_files(spark: SparkSession, path: str | list[str], fmt: str = "csv",
                       columns: dict[str, str] | None = None, **options) -> DataFrame:
    """Read reading files whose headers may differ in spelling and order.

    Files with the same header are scanned together, and all scans are united by
    column name, so a value can't end up in another column.  ``source_file`` is the
    path of the file each row came from, unless the files carry that column
    themselves.  Raises ``ValueError`` naming the columns that a file lacks.
    ``options`` go to Spark's reader, such as ``multiLine`` for line breaks in values.
    """
    wanted = columns or {c: RAW_READING_TYPES[c] for c in CORE_READING_COLUMNS}
    if fmt == "csv":
        # With a null value that no file holds, a missing value is null and quoted empty text stays empty.
        options = {"header": True, "escape": '"', "nullValue": "\0", **options}
    parts = []
    for header, files in file_layouts(spark, path, fmt, options).items():
        names = [normalise_header(c) for c in header]
        reader = spark.read.format(fmt).options(**options)
        if fmt == "csv":
            reader = reader.schema(StructType([StructField(c, StringType()) for c in names]))
        rows = reader.load(files).toDF(*names)
        if "source_file" not in names:
            rows = rows.withColumn("source_file", F.col("_metadata.file_path"))
        try:
            parts.append(require_columns(rows, wanted))
        except ValueError as e:
            raise ValueError(f"{files[0]}: {e}") from e
    if not parts:
        raise ValueError(f"no files in {path}")
    return reduce(DataFrame.unionByName, parts)


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet",
                  columns: dict[str, str] | list[str] | None = None) -> DataFrame:
    """Read reading files in ``fmt`` (``parquet`` or ``csv``) and select columns by name."""
    if fmt == "csv":
        return read_reading_files(spark, path, fmt, columns)
    df = spark.read.format(fmt).load(path)
    if columns is None:
        return df
    return require_columns(df, columns)
