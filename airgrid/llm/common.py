"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgrid.session import fresh_dir
from airgrid.sources.tables import read_table

WHITESPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GROUP_BYTES = 1 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    Cuts lineage where a result feeds several branches.  The files outlive any
    executor, and Spark knows the size of the table that it reads back.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(table: DataFrame) -> None:
    """Delete a table that ``stored`` wrote in this run, once nothing reads it any more."""
    jvm = table.sparkSession._jvm
    for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def add_computed(rows: DataFrame, of: str, columns: str, compute: Callable[[list], list[list]]) -> DataFrame:
    """Add ``columns`` ("name type, ..."), which ``compute`` finds from the values of a column, replacing any of these names.

    Spark hands over thousands of rows at once.  They are worked on and returned in
    groups of about GROUP_BYTES, so a task holds the results of few texts at a time.
    """
    added = StructType.fromDDL(columns)
    rows = rows.drop(*added.names)
    types = [field.type for field in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(of)
            size = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
            group = np.cumsum(pc.fill_null(size, 0).to_numpy(zero_copy_only=False).astype(np.int64)) // GROUP_BYTES
            edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                found = compute(part.column(of).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *map(pa.array, found, types)], names=[*part.schema.names, *added.names])

    return rows.mapInArrow(run, StructType([*rows.schema, *added]))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")
